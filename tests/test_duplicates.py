"""Groups of investors with similar names and a common contact. All of them are made up for the test."""

from ledgerfold.operators.duplicates import duplicate_investors
from ledgerfold.sources.storage import fresh_folder, storage_root, write_table

INVESTORS = [
    (1, "Ann Lee", "ann@x.com", "1-555"),
    (2, "ann lee ", "ANN@x.com ", None),
    (3, "Anne Leo", None, "44-555"),  # two edits from 1, same number abroad
    (4, "Anne Leona", "z@x.com", "1-555"),  # linked through 3 only
    (5, "Bob Ray", "ann@x.com", "1-777"),  # shares an address, not a name
    (6, "Ann Lee", "other@x.com", "1-999"),  # shares a name, not a contact
    (7, "", "e@x.com", None),
    (8, "Al", "e@x.com", None),
    (9, None, "e@x.com", None),
    (10, "Cy Dee", "", "555"),
    (11, "Cy Dee", "", "555"),  # empty contacts are never shared
]


def test_groups(spark):
    investors = spark.createDataFrame(INVESTORS, "investor_id long, name string, email string, phone string")
    root = storage_root(spark)
    found = duplicate_investors(investors, lambda table: write_table(table, fresh_folder(root, "test-links")))
    assert sorted((row.investor_id, row.group_id) for row in found.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7)]
