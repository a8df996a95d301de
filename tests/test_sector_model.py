import pytest
from pyspark.sql import functions as F

from tickerlens.operators.companies import clean_companies
from tickerlens.operators.sector_model import fill_with_model, fit_sector_model, predict_sectors
from tickerlens.plans.companies import sector_imputation_model
from tickerlens.sources.tables import read_listings


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_held_out_accuracy_beats_majority_class(spark, data_root, scale):
    known = clean_companies(read_listings(spark, f"{data_root}/{scale}")).where(F.col("sector").isNotNull())
    train, test = known.randomSplit([0.7, 0.3], seed=11)
    model = fit_sector_model(train)
    scored = predict_sectors(model, test).collect()
    assert len(scored) > 5
    accuracy = sum(r.predicted_sector == r.sector for r in scored) / len(scored)
    counts = {}
    for r in train.collect():
        counts[r.sector] = counts.get(r.sector, 0) + 1
    majority = max(counts, key=counts.get)
    baseline = sum(r.sector == majority for r in scored) / len(scored)
    assert accuracy > baseline
    assert accuracy >= 0.5


def test_only_missing_sectors_are_filled(spark, data_root):
    source = f"{data_root}/odd"
    cleaned = {r.ticker: r for r in clean_companies(read_listings(spark, source)).collect()}
    filled = sector_imputation_model(spark, source).collect()
    assert len(filled) == len(cleaned)
    for r in filled:
        before = cleaned[r.ticker]
        if before.sector is not None:
            assert r.sector == before.sector and r.sector_source == "given"
        else:
            assert r.sector_source == "model" and r.sector is not None and 0 < r.confidence <= 1


def test_industry_decides_when_names_say_nothing(spark):
    # Made-up companies for the test.
    rows = [(f"K{i}", "EAST", f"Name{i} Co", s, ind) for i, (s, ind) in enumerate(
        [("ENERGY", "Oil Wells"), ("ENERGY", "Oil Wells"), ("HEALTH", "Drug Labs"), ("HEALTH", "Drug Labs")] * 5)]
    rows.append(("Q1", "EAST", "Fresh Co", None, "Oil Wells"))
    rows.append(("Q2", "EAST", "Other Co", None, "Drug Labs"))
    df = spark.createDataFrame(rows, "ticker string, exchange string, name string, sector string, industry string")
    got = {r.ticker: r.sector for r in fill_with_model(df).collect() if r.ticker.startswith("Q")}
    assert got == {"Q1": "ENERGY", "Q2": "HEALTH"}
