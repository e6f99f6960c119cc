"""Column definitions of the filing tables.

A monthly sheet carries the 28 official columns, in this order.  Ingestion renames
them once to English snake case and declares their types; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 official sheet headers, in official order, with our name and type for each.
OFFICIAL_COLUMNS = (
    ("N° do Cadastro (SQL)", "cadastre_id", T.StringType()),
    ("Nome do Logradouro", "street", T.StringType()),
    ("Número", "street_number", T.StringType()),
    ("Complemento", "unit", T.StringType()),
    ("Bairro", "neighbourhood", T.StringType()),
    ("Referência", "landmark", T.StringType()),
    ("CEP", "postal_code", T.LongType()),
    ("Natureza de Transação", "nature", T.StringType()),
    ("Valor de Transação (declarado pelo contribuinte)", "declared_value", T.DoubleType()),
    ("Data de Transação", "transaction_date", T.DateType()),
    ("Valor Venal de Referência", "reference_value", T.DoubleType()),
    ("Proporção Transmitida (%)", "transfer_pct", T.DoubleType()),
    ("Valor Venal de Referência (proporcional)", "reference_value_prop", T.DoubleType()),
    ("Base de Cálculo adotada", "tax_base", T.DoubleType()),
    ("Tipo de Financiamento", "financing_type", T.StringType()),
    ("Valor Financiado", "financed_value", T.DoubleType()),
    ("Cartório de Registro", "registry_office", T.StringType()),
    ("Matrícula do Imóvel", "registry_number", T.StringType()),
    ("Situação do SQL", "cadastre_status", T.StringType()),
    ("Área do Terreno (m2)", "land_area", T.DoubleType()),
    ("Testada (m)", "frontage", T.DoubleType()),
    ("Fração Ideal", "ideal_fraction", T.DoubleType()),
    ("Área Construída (m2)", "built_area", T.DoubleType()),
    ("Uso (IPTU)", "use_code", T.LongType()),
    ("Descrição do uso (IPTU)", "use_description", T.StringType()),
    ("Padrão (IPTU)", "pattern_code", T.LongType()),
    ("Descrição do padrão (IPTU)", "pattern_description", T.StringType()),
    ("ACC (IPTU)", "completion_year", T.LongType()),
)

OFFICIAL_HEADER = tuple(h for h, _, _ in OFFICIAL_COLUMNS)
SHEET_COLUMNS = tuple(n for _, n, _ in OFFICIAL_COLUMNS)
UNNAMED_PREFIX = "__UNNAMED__"

LINEAGE_FIELDS = (
    T.StructField("source_file", T.StringType()),
    T.StructField("source_sheet", T.StringType()),
    T.StructField("source_month", T.ByteType()),
    T.StructField("source_row", T.LongType()),
)
LINEAGE_COLUMNS = tuple(f.name for f in LINEAGE_FIELDS)
ROW_IDENTITY = ("source_file", "source_sheet", "source_row")

INTERIM_SCHEMA = T.StructType(
    list(LINEAGE_FIELDS) + [T.StructField(n, t) for _, n, t in OFFICIAL_COLUMNS]
)
INTERIM_COLUMNS = tuple(INTERIM_SCHEMA.fieldNames())

DERIVED_FIELDS = (
    T.StructField("postal_norm", T.StringType()),
    T.StructField("postal_prefix", T.StringType()),
    T.StructField("property_age", T.LongType()),
    T.StructField("value_per_m2", T.DoubleType()),
    T.StructField("value_to_reference", T.DoubleType()),
)
FLAG_FIELDS = (
    T.StructField("flag_low_unit_value", T.BooleanType()),
    T.StructField("flag_below_reference", T.BooleanType()),
)
FLAG_COLUMNS = tuple(f.name for f in FLAG_FIELDS)
PROCESSED_SCHEMA = T.StructType(list(INTERIM_SCHEMA.fields) + list(DERIVED_FIELDS) + list(FLAG_FIELDS))
PROCESSED_COLUMNS = tuple(PROCESSED_SCHEMA.fieldNames())
VALID_COLUMNS = PROCESSED_COLUMNS + ("transaction_month",)

MODEL_COLUMNS = (
    "built_area",
    "postal_prefix",
    "pattern_code",
    "property_age",
    "ideal_fraction",
    "transaction_month",
    "declared_value",
    "flag_low_unit_value",
    "flag_below_reference",
    "transaction_date",
)

SHEET_HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("sheet_position", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

PRICE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("built_area", T.DoubleType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("pattern_code", T.LongType()),
        T.StructField("completion_year", T.LongType()),
        T.StructField("ideal_fraction", T.DoubleType()),
    ]
)

PATTERN_TYPES_SCHEMA = T.StructType(
    [T.StructField("pattern_code", T.LongType()), T.StructField("pattern_description", T.StringType())]
)
USE_TYPES_SCHEMA = T.StructType(
    [T.StructField("use_code", T.LongType()), T.StructField("use_description", T.StringType())]
)
