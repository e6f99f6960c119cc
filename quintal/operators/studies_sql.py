"""Reference SQL (DuckDB dialect) of the price studies, cross-sheet filings and request comparisons."""

from quintal import schema as S
from quintal.operators.cleaning_sql import PROCESSED_ROWS_SQL, VALID_ROWS_SQL

_SHEET = ", ".join(S.SHEET_COLUMNS)

ACCEPTED_REQUESTS_SQL = """
accepted as (
  select *, substr(regexp_replace(postal_code, '[^0-9]', '', 'g'), 1, 4) as postal_prefix, 2025 - completion_year as property_age
  from price_requests
  where built_area between 1 and 3000 and completion_year between 1919 and 2025 and ideal_fraction between 0.0001 and 1
    and pattern_code in (select pattern_code from valid) and length(regexp_replace(postal_code, '[^0-9]', '', 'g')) = 8
)"""

COMPARABLE_SALES_SQL = f"""
with {VALID_ROWS_SQL}, {ACCEPTED_REQUESTS_SQL},
asked as (select *, row_number() over () as request_row from accepted),
sales as (select distinct on (source_file, source_sheet, source_row) * from valid where built_area is not null),
pairs as (
  select a.request_id, a.received_at, abs(s.built_area - a.built_area) as area_gap, s.source_file, s.source_sheet, s.source_row,
    s.transaction_date, s.built_area, s.declared_value, s.value_per_m2, row_number() over (partition by a.request_row
      order by abs(s.built_area - a.built_area), s.transaction_date desc, s.source_file, s.source_sheet, s.source_row) as comparable_rank
  from asked a join sales s on a.postal_prefix = s.postal_prefix and a.pattern_code = s.pattern_code)
select request_id, received_at, comparable_rank, area_gap, source_file, source_sheet, source_row, transaction_date, built_area,
  declared_value, value_per_m2 from pairs where comparable_rank <= 5
"""

ASSESSMENT_RATIO_STUDY_SQL = f"""
with {VALID_ROWS_SQL},
sold as (select postal_prefix, reference_value_prop as r, declared_value as v, r / v as ratio from valid where r > 0 and v > 0),
both_levels as (select * from sold where postal_prefix is not null union all select 'ALL', r, v, ratio from sold),
middle as (select postal_prefix, median(ratio) as m from both_levels group by 1)
select postal_prefix, count(*) as rows, m as median_ratio, avg(ratio) as mean_ratio, sum(r) / sum(v) as weighted_ratio,
  100 * avg(abs(ratio - m)) / m as dispersion, avg(ratio) / (sum(r) / sum(v)) as price_bias
from both_levels join middle using (postal_prefix) group by postal_prefix, m
"""

LOCAL_PRICE_OUTLIERS_SQL = f"""
with {PROCESSED_ROWS_SQL},
peers as (select * from processed where value_per_m2 > 0 and isfinite(value_per_m2) and postal_prefix is not null and pattern_code is not null),
middle as (select postal_prefix, pattern_code, count(*) as n, median(value_per_m2) as m from peers group by 1, 2),
measured as (select *, ln(value_per_m2 / m) as deviation from peers join middle using (postal_prefix, pattern_code)),
spread as (select postal_prefix, pattern_code, median(abs(deviation)) as s from measured group by 1, 2)
select source_file, source_sheet, source_row, value_per_m2, n as peers, m as local_median, deviation,
  case when s > 0 then deviation / s end as score
from measured join spread using (postal_prefix, pattern_code)
"""

LATE_FILING_FORECAST_SQL = f"""
with {VALID_ROWS_SQL},
filed as (select transaction_month as m, source_month - transaction_month as d, count(*) as n from valid where source_month between 1 and 12 group by 1, 2),
growth as (
  select step, coalesce(sum(n) filter (d <= step) / nullif(sum(n) filter (d <= step - 1), 0), 1) as g
  from range(1, 12) r(step) left join filed on m <= 12 - step group by step)
select m as transaction_month, rows, rows * coalesce(factor, 1) as expected_rows, 1 / coalesce(factor, 1) as completeness
from (select m, sum(n) as rows, (select product(g) from growth where step >= 13 - m) as factor from filed group by m)
"""

DUPLICATE_FILINGS_SQL = f"""
with {VALID_ROWS_SQL},
kept as (select distinct source_file, source_sheet, source_row from valid),
copies as (
  select {_SHEET}, min((source_file, source_sheet, source_row)) as first, count(*) as rows,
    count(distinct (source_file, source_sheet, source_row)) as sheet_rows
  from transfers group by {_SHEET} having count(*) > 1)
select first[1] as first_source_file, first[2] as first_source_sheet, first[3] as first_source_row, rows, sheet_rows,
  first in (select (source_file, source_sheet, source_row) from kept) as in_analysis
from copies
"""

_USABLE = {
    "postal_code": "postal_code between 1 and 99999999", "built_area": "built_area between 1 and 3000", "pattern_code": "pattern_code is not null",
    "completion_year": "completion_year between 1919 and 2025", "ideal_fraction": "ideal_fraction between 0.0001 and 1",
}
PROPERTY_REGISTER_SQL = f"""
with numbered as (
  select *, row_number() over (partition by cadastre_id order by transaction_date nulls first, source_file, source_sheet, source_row) as age
  from (select distinct * from transfers where cadastre_id is not null))
select cadastre_id, count(*) as filings, max(transaction_date) as last_transaction_date,
  {", ".join(f"arg_max({c}, age) filter ({good}) as {c}" for c, good in _USABLE.items())},
  {" + ".join(f"cast(count(distinct {c}) filter ({good}) > 1 as integer)" for c, good in _USABLE.items())} as conflicts
from numbered group by cadastre_id
"""

NEIGHBOURHOOD_FILL_SQL = r"""
with plain as (
  select *, trim(regexp_replace(strip_accents(upper(neighbourhood)), '[\s\x{00A0}]+', ' ', 'g')) as p from transfers),
usable as (select * replace (case when p != '' and not regexp_matches(p, 'TORRE|BLOCO|EDIFICIO|APTO|APART|COND') then p end as p) from plain),
common as (
  select postal_code, p as common from (
    select postal_code, p, row_number() over (partition by postal_code order by count(*) desc, p) as place
    from usable where p is not null and postal_code != 0 group by postal_code, p) where place = 1)
select source_file, source_sheet, source_row, coalesce(p, common) as neighbourhood_clean,
  case when p is not null then 'own' when common is not null then 'postal_code' else 'none' end as origin
from usable left join common using (postal_code)
"""

_TRAINING_SQL = """
trained as (
  select * from valid where built_area is not null and postal_prefix is not null and pattern_code is not null
    and property_age is not null and ideal_fraction is not null and declared_value is not null)"""


def _long(source: str, columns: tuple, kind: str, keys: str = "") -> str:
    return " union all ".join(f"select {keys}'{c}' as feature, cast({c} as {kind}) as x from {source}" for c in columns)


REQUEST_DRIFT_SQL = f"""
with {VALID_ROWS_SQL}, {ACCEPTED_REQUESTS_SQL}, {_TRAINING_SQL},
monthly as (select *, cast(date_trunc('month', requested_at) as date) as request_month from accepted),
numbers as ({_long("monthly", ("built_area", "property_age", "ideal_fraction"), "double", "request_month, ")}),
own_numbers as ({_long("trained", ("built_area", "property_age", "ideal_fraction"), "double")}),
months as (select distinct request_month, feature from numbers),
steps as (
  select request_month, feature, x, 1.0 / count(*) over (partition by request_month, feature) as up, 0.0 as down from numbers
  union all select request_month, feature, x, 0.0, 1.0 / count(*) over (partition by request_month, feature) from months join own_numbers using (feature)),
gaps as (select request_month, feature, abs(sum(up - down) over (partition by request_month, feature order by x)) as gap from steps),
bounds as (select feature, min(x) as low, max(x) as high from own_numbers group by 1),
outside as (select request_month, feature, count(*) as requests, avg(cast(x < low or x > high as integer)) as unseen_share
  from numbers join bounds using (feature) group by 1, 2),
names as ({_long("monthly", ("postal_prefix", "pattern_code"), "varchar", "request_month, ")}),
own_names as ({_long("trained", ("postal_prefix", "pattern_code"), "varchar")}),
own_shares as (select feature, x, count(*) / sum(count(*)) over (partition by feature) as q from own_names group by 1, 2),
shares as (select request_month, feature, x, count(*) as n, count(*) / sum(count(*)) over (partition by request_month, feature) as p from names group by 1, 2, 3),
grid as (select m.request_month, s.feature, s.x from (select distinct request_month, feature from names) m join own_shares s using (feature)
  union select request_month, feature, x from shares)
select request_month, feature, requests, distance, unseen_share
from outside join (select request_month, feature, max(gap) as distance from gaps group by 1, 2) using (request_month, feature)
union all
select request_month, feature, cast(sum(n) as bigint), sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2, coalesce(sum(n) filter (q is null), 0) / sum(n)
from grid left join shares using (request_month, feature, x) left join own_shares using (feature, x) group by 1, 2
"""
