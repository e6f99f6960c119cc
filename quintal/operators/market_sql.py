"""Reference SQL (DuckDB dialect) of the market aggregates, used to test them."""

from quintal.operators.cleaning_sql import VALID_ROWS_SQL

MONTH_NAME_SQL = (
    "(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'])[transaction_month]"
)


def _median_by(source: str, value: str, group: str) -> str:
    """Mean of the two middle values per group, spelled with row numbers."""
    return f"""(
  select {group}, avg({value}) as median_value from (
    select {group}, {value},
      row_number() over (partition by {group} order by {value}) - 1 as pos,
      count(*) over (partition by {group}) as n
    from {source} where {value} is not null
  ) where pos in (floor((n - 1) / 2.0), ceil((n - 1) / 2.0)) group by {group}
)"""


MONTHLY_TREND_SQL = f"""
with {VALID_ROWS_SQL},
counts as (select transaction_month, count(*) as rows from valid group by 1),
med as {_median_by('valid', 'declared_value', 'transaction_month')}
select c.transaction_month, {MONTH_NAME_SQL.replace('transaction_month', 'c.transaction_month')} as month_name,
  c.rows, m.median_value
from counts c left join med m using (transaction_month)
order by 1
"""

BANDS_SQL = """
case when declared_value is null or isnan(declared_value) then null
  when declared_value <= 300000 then 1 when declared_value <= 500000 then 2
  when declared_value <= 1000000 then 3 when declared_value <= 2000000 then 4
  when declared_value <= 5000000 then 5 else 6 end
"""
BANDS_LEFT_SQL = """
case when declared_value is null or isnan(declared_value) then null
  when declared_value < 300000 then 1 when declared_value < 500000 then 2
  when declared_value < 1000000 then 3 when declared_value < 2000000 then 4
  when declared_value < 5000000 then 5 else 6 end
"""
BAND_NAMES_SQL = "(['Até R$ 300 mil','R$ 300–500 mil','R$ 500 mil–1 mi','R$ 1–2 mi','R$ 2–5 mi','Acima de R$ 5 mi'])"

PRICE_BANDS_SQL = f"""
with {VALID_ROWS_SQL},
b as (select source_file, source_sheet, source_row, declared_value,
  cast({BANDS_SQL} as integer) as band_right_ordinal, cast({BANDS_LEFT_SQL} as integer) as band_left_ordinal from valid)
select source_file, source_sheet, source_row, declared_value,
  band_right_ordinal, {BAND_NAMES_SQL}[band_right_ordinal] as band_right,
  band_left_ordinal, {BAND_NAMES_SQL}[band_left_ordinal] as band_left
from b
"""

BAND_DISTRIBUTION_SQL = f"""
with {VALID_ROWS_SQL},
b as (select cast({BANDS_SQL} as integer) as band_ordinal from valid)
select band_ordinal, {BAND_NAMES_SQL}[band_ordinal] as band, count(*) as rows
from b where band_ordinal is not null group by 1 order by 1
"""

SLICE_PREDICATE_SQL = (
    "built_area between 50 and 150 and pattern_code in (22, 23) "
    "and declared_value > 500000 and declared_value <= 1000000"
)

SLICE_FILTER_SQL = f"""
with {VALID_ROWS_SQL}
select source_file, source_sheet, source_row, built_area, declared_value, transaction_month, pattern_code, postal_prefix
from valid where {SLICE_PREDICATE_SQL} and transaction_month in (2, 3)
"""

SLICED_MONTHLY_TREND_SQL = f"""
with {VALID_ROWS_SQL},
part as (select * from valid where {SLICE_PREDICATE_SQL}),
counts as (select transaction_month, count(*) as rows from part group by 1),
med as {_median_by('part', 'declared_value', 'transaction_month')}
select c.transaction_month, {MONTH_NAME_SQL.replace('transaction_month', 'c.transaction_month')} as month_name,
  c.rows, m.median_value
from counts c left join med m using (transaction_month)
order by 1
"""

SLICE_KPIS_SQL = f"""
with {VALID_ROWS_SQL},
part as (select *, 1 as g from valid where {SLICE_PREDICATE_SQL} and transaction_month in (2, 3)),
mv as {_median_by('part', 'declared_value', 'g')},
ma as {_median_by('part', 'built_area', 'g')},
mu as {_median_by('part', 'value_per_m2', 'g')}
select (select count(*) from part) as rows,
  (select median_value from mv) as median_value,
  (select median_value from ma) as median_area,
  (select median_value from mu) as median_value_per_m2,
  100.0 * (select count(*) from part) / (select count(*) from valid) as share_pct
where (select count(*) from part) > 0
"""

FILTER_DOMAINS_SQL = f"""
with {VALID_ROWS_SQL}
select
  (select list(distinct transaction_month order by transaction_month) from valid where transaction_month is not null) as months,
  (select list(distinct postal_prefix order by postal_prefix) from valid where postal_prefix is not null) as prefixes,
  (select min(built_area) from valid) as area_min,
  (select max(built_area) from valid) as area_max
"""

POSTAL_PREFIXES_SQL = f"""
with {VALID_ROWS_SQL},
lv as (select unnest([3, 4, 5]) as level),
p as (select level, substr(postal_norm, 1, level) as prefix from valid, lv where postal_norm is not null)
select cast(level as integer) as level, prefix, count(*) as rows from p group by 1, 2 order by 1, 2
"""

PATTERN_LABEL_SQL_TEMPLATE = """
concat_ws(' — ', cast({code} as varchar),
  case when (({code} % 10) + 10) % 10 between 0 and 5
    then (['Padrão A','Padrão B','Padrão C','Padrão D','Padrão E','Padrão F'])[((({code} % 10) + 10) % 10) + 1] end,
  nullif(regexp_replace({desc}, '^\\s+|\\s+$', '', 'g'), ''))
"""

PATTERN_LABELS_SQL = (
    "select pattern_code, "
    + PATTERN_LABEL_SQL_TEMPLATE.format(code="pattern_code", desc="pattern_description")
    + " as pattern_label from pattern_types"
)

PATTERN_DICTIONARY_SQL = f"""
with {VALID_ROWS_SQL},
d as (select pattern_code, max(nullif(regexp_replace(pattern_description, '^\\s+|\\s+$', '', 'g'), '')) as description
  from valid where pattern_code is not null group by 1)
select pattern_code, {PATTERN_LABEL_SQL_TEMPLATE.format(code='pattern_code', desc='description')} as pattern_label
from d order by 1
"""

APPROX_MONTHLY_COUNTS_SQL = f"""
with {VALID_ROWS_SQL}
select transaction_month, {MONTH_NAME_SQL} as month_name, count(*) as rows
from valid group by 1 order by 1
"""

LOCALE_FORMAT_SQL = f"""
with t as ({MONTHLY_TREND_SQL})
select transaction_month, translate(format('{{:,d}}', rows), ',.', '.,') as rows_text,
  'R$ ' || translate(format('{{:,.2f}}', median_value), ',.', '.,') as median_text
from t
"""
