"""Reference SQL (DuckDB dialect) of the cleaning chain, used to test the operators.

``PROCESSED_ROWS_SQL`` and ``VALID_ROWS_SQL`` are CTE bodies over a ``transfers``
view; the query constants elsewhere start with them.
"""

SCOPE_PREDICATE_SQL = (
    "nature = '1.Compra e venda' and use_code = 20 and abs(transfer_pct - 100) < 1e-9"
)
YEAR_PREDICATE_SQL = "transaction_date >= date '2025-01-01' and transaction_date < date '2026-01-01'"


def _ieee_div(a: str, b: str) -> str:
    return (
        f"case when {a} is null or {b} is null then null::double "
        f"when {b} = 0 then case when {a} > 0 then 'inf'::double when {a} < 0 then '-inf'::double "
        f"else 'nan'::double end else {a}::double / {b} end"
    )


_POSTAL_TEXT = "cast(postal_code as varchar)"

DERIVED_SQL = f"""
  case when length({_POSTAL_TEXT}) < 8 then lpad({_POSTAL_TEXT}, 8, '0') else {_POSTAL_TEXT} end as postal_norm,
  substr(case when length({_POSTAL_TEXT}) < 8 then lpad({_POSTAL_TEXT}, 8, '0') else {_POSTAL_TEXT} end, 1, 4) as postal_prefix,
  2025 - completion_year as property_age,
  {_ieee_div('declared_value', 'built_area')} as value_per_m2,
  {_ieee_div('declared_value', 'reference_value_prop')} as value_to_reference
"""

SCOPE_ROWS_SQL = f"scope as (select * from transfers where {SCOPE_PREDICATE_SQL})"

PROCESSED_ROWS_SQL = f"""
derived as (
  select *, {DERIVED_SQL}
  from transfers where {SCOPE_PREDICATE_SQL} and {YEAR_PREDICATE_SQL}
),
processed as (
  select *, value_per_m2 < 100 as flag_low_unit_value, value_to_reference < 0.10 as flag_below_reference
  from derived
)"""

VALID_ROWS_SQL = (
    PROCESSED_ROWS_SQL
    + """,
valid as (
  select *, cast(month(transaction_date) as integer) as transaction_month
  from processed where not flag_low_unit_value and not flag_below_reference
)"""
)

SCOPE_FILTER_SQL = f"select * from transfers where {SCOPE_PREDICATE_SQL}"
YEAR_FILTER_SQL = f"select * from transfers where {SCOPE_PREDICATE_SQL} and {YEAR_PREDICATE_SQL}"
DERIVE_FEATURES_SQL = f"""
select source_file, source_sheet, source_row, {DERIVED_SQL}
from transfers where {SCOPE_PREDICATE_SQL} and {YEAR_PREDICATE_SQL}
"""
QUALITY_FLAGS_SQL = (
    "with "
    + PROCESSED_ROWS_SQL
    + " select source_file, source_sheet, source_row, flag_low_unit_value, flag_below_reference from processed"
)
PROCESSED_TABLE_SQL = "with " + PROCESSED_ROWS_SQL + " select * from processed"
VALID_RECORDS_SQL = "with " + VALID_ROWS_SQL + " select * from valid"
DATE_RANGE_SCAN_SQL = (
    "with "
    + PROCESSED_ROWS_SQL
    + " select * from processed where transaction_date >= date '2025-01-01' and transaction_date < date '2025-12-01'"
)
