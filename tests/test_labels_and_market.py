"""Labels, formats, bands and market slices on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG
from quintal.functions.labels import band_label, band_ordinal, currency_text, integer_text, pattern_label
from quintal.operators import market


def test_pattern_labels(spark):
    rows = [(22, "RESIDENCIAL VERTICAL"), (13, "\u00a0GALPÃO\n"), (31, "LOJA DE RUA"), (22, None), (26, "OUTRO PADRÃO"), (-7, ""), (29, "X")]
    df = spark.createDataFrame(rows, "pattern_code long, pattern_description string")
    got = [r[0] for r in df.select(pattern_label(F.col("pattern_code"), F.col("pattern_description"))).collect()]
    assert got == [
        "22 — Padrão C — RESIDENCIAL VERTICAL",
        "13 — Padrão D — GALPÃO",
        "31 — Padrão B — LOJA DE RUA",
        "22 — Padrão C",
        "26 — OUTRO PADRÃO",
        "-7 — Padrão D",
        "29 — X",
    ]


def test_pattern_dictionary_skips_null_codes_and_repeats(spark):
    rows = [(22, "RESIDENCIAL VERTICAL"), (22, "RESIDENCIAL VERTICAL"), (None, "x"), (23, None), (23, " ")]
    df = spark.createDataFrame(rows, "pattern_code long, pattern_description string")
    got = [tuple(r) for r in market.pattern_dictionary(df).collect()]
    assert got == [(22, "22 — Padrão C — RESIDENCIAL VERTICAL"), (23, "23 — Padrão D")]


def test_brazilian_formats(spark):
    df = spark.createDataFrame([(1000, 1000.0), (63807, 228857.12), (1, 0.5), (0, 2.675)], "n long, v double")
    got = [tuple(r) for r in df.select(integer_text(F.col("n")), currency_text(F.col("v"))).collect()]
    assert got == [("1.000", "R$ 1.000,00"), ("63.807", "R$ 228.857,12"), ("1", "R$ 0,50"), ("0", "R$ 2,67")]


def test_band_boundaries_in_both_closures(spark):
    vals = [300000.0, 500000.0, 1000000.0, 2000000.0, 5000000.0, 5000001.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "declared_value double")
    out = df.select(
        band_label(band_ordinal(F.col("declared_value"), DEFAULT_CONFIG, "right")).alias("r"),
        band_ordinal(F.col("declared_value"), DEFAULT_CONFIG, "left").alias("l"),
    ).collect()
    assert [r["r"] for r in out] == ["Até R$ 300 mil", "R$ 300–500 mil", "R$ 500 mil–1 mi", "R$ 1–2 mi", "R$ 2–5 mi", "Acima de R$ 5 mi", None]
    assert [r["l"] for r in out] == [2, 3, 4, 5, 6, 6, None]


@pytest.fixture()
def slice_rows(spark):
    rows = [  # made up for the tests
        (11, 34.5, 189000.0, 5, 25, "0216"),
        (12, 61.0, 505000.0, 6, 13, "0302"),
        (13, 61.0, 612500.0, 6, 13, "0417"),
        (14, 77.25, 1340000.0, 9, 13, "0417"),
        (15, 212.0, 5900000.0, 11, 45, "0566"),
        (16, 300.0, 420000.0, 11, 25, "0216"),
    ]
    return spark.createDataFrame(rows, "id long, built_area double, declared_value double, transaction_month int, pattern_code long, postal_prefix string")


@pytest.mark.parametrize(
    "sl, ids",
    [
        (market.MarketSlice(61, 212), [12, 13, 14, 15]),
        (market.MarketSlice(62, 100), [14]),
        (market.MarketSlice(months=(6,), patterns=(13,), prefixes=("0417",), band="R$ 500 mil–1 mi"), [13]),
        (market.MarketSlice(band="Acima de R$ 5 mi"), [15]),
    ],
)
def test_slice_filter_selects(slice_rows, sl, ids):
    assert sorted(r["id"] for r in market.slice_filter(slice_rows, sl).collect()) == ids


def test_slice_filter_rejects_bad_arguments(slice_rows):
    with pytest.raises(ValueError):
        market.slice_filter(slice_rows, market.MarketSlice(band="cheap"))
    with pytest.raises(ValueError):
        market.slice_filter(slice_rows, market.MarketSlice(90, 30))


def test_empty_slice_has_no_kpi_row(spark, slice_rows):
    rows = slice_rows.withColumn("value_per_m2", F.col("declared_value") / F.col("built_area"))
    assert market.slice_kpis(rows, market.MarketSlice(1000, 2000)).count() == 0
    k = market.slice_kpis(rows, market.MarketSlice(60, 80)).first()
    assert k["rows"] == 3 and k["median_value"] == 612500.0 and k["share_pct"] == 50.0


def test_filter_domains_exact_bounds(spark):
    df = spark.createDataFrame([(1, "0453", 99.5), (3, None, 20.25), (1, "0301", None)], "transaction_month int, postal_prefix string, built_area double")
    r = market.filter_domains(df).first()
    assert r["months"] == [1, 3] and r["prefixes"] == ["0301", "0453"] and r["area_min"] == 20.25 and r["area_max"] == 99.5
