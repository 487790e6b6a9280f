"""Changes of published totals by another alias table."""

from __future__ import annotations

from pyspark.sql import functions as F

from alertlens import jobs
from alertlens.plans.alerts import typed_lines
from alertlens.plans.alias_preview import preview_aliases, with_suggestions
from test_operators import aliases, gazetteer, raw_rows


def test_a_moved_spelling_changes_both_districts(spark):
    day = "2019-03-05"
    lines = typed_lines(raw_rows(spark, [
        ("a", day, "MARE", "5"), ("b", day, "MARE", None), ("c", day, "Maré", "0.1"), ("d", day, "Ailleurs", "7"),
        ("e", "2090-01-01", "Ailleurs", "9"), ("f", day, None, "3")]))
    other = spark.createDataFrame([(1, "Ailleurs", "Maré"), (2, "MARE", "Kitaso")], aliases(spark).schema)

    def preview(old, new):
        return {tuple(r) for r in preview_aliases(lines, old, new, gazetteer(spark), end="2020-01-01").collect()}

    # Kitaso is the name of two districts.
    assert preview(aliases(spark), other) == {
        ("QM0308", 5.1, 7.1, 3, 2), ("QM0105", 0.0, 5.0, 0, 2), ("QM1003", 0.0, 5.0, 0, 2)}
    assert preview(other, aliases(spark)) == {(c, b, a, m, n) for c, a, b, n, m in preview(aliases(spark), other)}
    assert preview(other, other) == set()


def test_preview_equals_the_difference_of_two_summaries(spark, sf0001, tmp_path):
    present = spark.read.parquet(f"{sf0001}/place_aliases.parquet")
    proposed = with_suggestions(present, jobs.suggest_aliases(spark, sf0001))
    for name in ("alert_rows", "workbook_files", "gazetteer"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    proposed.write.parquet(str(tmp_path / "place_aliases.parquet"))

    def totals(folder):
        return {r.adm2_code: (round(r.total_households, 6), r.alert_count)
                for r in jobs.summary_by_district(spark, str(folder)).collect()}

    before, after = totals(sf0001), totals(tmp_path)
    want = {code: (before.get(code, (0, 0)), after.get(code, (0, 0))) for code in before | after}
    want = {code: pair for code, pair in want.items() if pair[0] != pair[1]}
    rows = jobs.preview_aliases(spark, sf0001).withColumns({
        c: F.round(c, 6) for c in ("households_before", "households_after")}).collect()
    assert {r.adm2_code: ((r.households_before, r.alerts_before), (r.households_after, r.alerts_after)) for r in rows} == want
    assert want and all(r.alerts_after >= r.alerts_before for r in rows)
