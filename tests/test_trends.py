from pyspark.sql import functions as F

from billwise import jobs

from conftest import data_root


def test_restatements_end_at_the_billed_mrr(spark):
    folder = str(data_root() / "sf0.001")
    rows = jobs.mrr_restatements(spark, folder).collect()
    latest, added = {}, {}
    for r in sorted(rows, key=lambda r: r.load_month):
        latest[r.invoice_month] = r.known_mrr_eur
        added[r.invoice_month] = added.get(r.invoice_month, 0) + r.added_mrr_eur
        assert r.known_mrr_eur == added[r.invoice_month]
    billed = jobs.fct_mrr_monthly_by_plan(spark, folder).groupBy("revenue_month").agg(F.sum("mrr_eur").alias("eur"))
    assert latest == {r.revenue_month: r.eur for r in billed.where("eur > 0").collect()}


def test_movement_adds_up(spark):
    movement = jobs.mrr_movement(spark, str(data_root() / "odd"))
    gap = F.expr("opening_mrr_eur + new_mrr_eur + expansion_mrr_eur + contraction_mrr_eur + churned_mrr_eur - closing_mrr_eur")
    assert movement.where(gap != 0).count() == 0
    assert movement.where("contraction_mrr_eur > 0 or churned_mrr_eur > 0").count() == 0
