"""Clean rows that are written once for all stages of a fit."""

from __future__ import annotations

from factorframe.plans.context import PanelContext
from factorframe.schema import FACTORS, KEYS, PANEL_SCHEMA


def test_stored_panel_is_cleaned_once(spark, tmp_path):
    def row(period: int, entity: int, value: float | None) -> dict:
        return dict.fromkeys(PANEL_SCHEMA.names) | {
            "timestamp": period, "id": entity, "y": value, FACTORS[0]: value, FACTORS[1]: float("nan")}

    rows = [row(period, entity, period / 4) for period in range(4) for entity in range(3)]
    spark.createDataFrame(rows + rows[:5], PANEL_SCHEMA).write.parquet(str(tmp_path / "panel.parquet"))
    plain = PanelContext(spark, str(tmp_path))
    stored = plain.stored(FACTORS[:2])
    for of in ("train", "test"):
        found = getattr(stored, of)(FACTORS[:2])
        assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert found.orderBy(KEYS).collect() == getattr(plain, of)(FACTORS[:2]).orderBy(KEYS).collect()
    early = PanelContext(spark, str(tmp_path), stored.split, 1, stored.written)
    assert early.clean([]).count() == 6 and early.raw.count() == 11
