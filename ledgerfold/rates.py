"""The firm's pay and fee rates.

Defaults are the firm's published rules:

* a broker earns 100 dollars per work day plus a commission on investor
  purchases: 1% of the value for stock type 1 (blue chip), 50% for any other
  type;
* the firm earns 0.25% of each purchase or sale of a type-1 stock and 0.5%
  of any other, plus a currency surcharge of 2% for Shekel and 1% for Euro
  investors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class PayRates:
    daily_base_pay: Decimal = Decimal("100")
    low_fee_stock_type: int = 1
    broker_rate_low_fee_type: Decimal = Decimal("0.01")
    broker_rate_other_types: Decimal = Decimal("0.5")
    company_rate_low_fee_type: Decimal = Decimal("0.0025")
    company_rate_other_types: Decimal = Decimal("0.005")
    currency_surcharge: dict[str, Decimal] = field(
        default_factory=lambda: {"Shekel": Decimal("0.02"), "Euro": Decimal("0.01")}
    )

    def __hash__(self) -> int:
        return hash((self.daily_base_pay, self.low_fee_stock_type, tuple(sorted(self.currency_surcharge.items()))))


DEFAULT_RATES = PayRates()
