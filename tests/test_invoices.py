from retailwx.operators import ingest
from retailwx.plans.invoices import InvoiceSums, winners
from retailwx.session import fresh_dir
from tests.helpers import catalog, shops, till


def test_only_invoices_of_earlier_batches_are_decided_again(spark):
    """Made-up lines: of two late invoices one is stored already."""
    stores = ingest.stores_load(shops(spark, [(1, "S", "A", "North", 7, "00000")])).accepted
    products = ingest.products_load(catalog(spark, [(1, "P", "C", 1.0, "High", "low")])).accepted
    sums = InvoiceSums(spark, fresh_dir(spark, "test-invoices"), stores, products, True, buckets=2)
    day = "2024-05-02 10:00:00"
    sums.add(till(spark, [(f"I{i}", day, 1, 1, 1, 2, 3.0) for i in range(9)]), 0)
    sums.add(till(spark, [("I0", day, 1, 1, 1, 1, 4.0), ("new", day, 1, 1, 1, 5, 6.0)]), 1)
    now, before = (sorted((r.transaction_id, r.quantity) for r in winners(rows).collect()) for rows in sums.decided(1))
    assert now == [("I0", 3), ("new", 5)]
    assert before == [("I0", 2)]
