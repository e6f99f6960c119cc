"""Reference SQL (DuckDB dialect) of the profiling aggregates, used to test them."""

from quintal.operators.cleaning_sql import (
    DERIVED_SQL,
    PROCESSED_ROWS_SQL,
    SCOPE_PREDICATE_SQL,
    SCOPE_ROWS_SQL,
    VALID_ROWS_SQL,
    YEAR_PREDICATE_SQL,
)

_FLAGS_OK = "coalesce(not (value_per_m2 < 100) and not (value_to_reference < 0.10), false)"

RECORD_FUNNEL_SQL = f"""
with d as (select *, {DERIVED_SQL} from transfers),
f as (select
  coalesce(nature = '1.Compra e venda', false) as s,
  coalesce(use_code = 20, false) as a,
  coalesce(abs(transfer_pct - 100) < 1e-9, false) as t,
  coalesce({YEAR_PREDICATE_SQL}, false) as y,
  {_FLAGS_OK} as v from d)
select * from (
  select 1 as step_order, 'raw' as step, count(*) as rows from f union all
  select 2, 'sale', count(*) filter (where s) from f union all
  select 3, 'apartment', count(*) filter (where s and a) from f union all
  select 4, 'full_transfer', count(*) filter (where s and a and t) from f union all
  select 5, 'study_year', count(*) filter (where s and a and t and y) from f union all
  select 6, 'valid', count(*) filter (where s and a and t and y and v) from f union all
  select 7, 'apartment_only', count(*) filter (where a) from f
) order by 1
"""

PROCESSED_COLUMN_NAMES = (
    "source_file source_sheet source_month source_row cadastre_id street street_number unit neighbourhood landmark "
    "postal_code nature declared_value transaction_date reference_value transfer_pct reference_value_prop tax_base "
    "financing_type financed_value registry_office registry_number cadastre_status land_area frontage ideal_fraction "
    "built_area use_code use_description pattern_code pattern_description completion_year postal_norm postal_prefix "
    "property_age value_per_m2 value_to_reference flag_low_unit_value flag_below_reference"
).split()

COMPLETENESS_SQL = (
    f"with {PROCESSED_ROWS_SQL} select * from ("
    + " union all ".join(
        f"select '{c}' as column_name, count({c}) as non_null, "
        f"case when count(*) = 0 then 0.0 else 100.0 * count({c}) / count(*) end as pct from processed"
        for c in PROCESSED_COLUMN_NAMES
    )
    + ")"
)

_SUMMARY = ("declared_value", "built_area", "ideal_fraction", "property_age", "reference_value_prop", "value_per_m2", "value_to_reference")


def _long(cols, source):
    return " union all ".join(
        f"select '{c}' as column_name, cast({c} as double) as x from {source} where {c} is not null and not isnan(cast({c} as double))"
        for c in cols
    )


NUMERIC_SUMMARY_SQL = f"""
with {PROCESSED_ROWS_SQL},
l as ({_long(_SUMMARY, 'processed')}),
r as (select column_name, x, row_number() over (partition by column_name order by x) - 1 as pos,
  count(*) over (partition by column_name) as n from l),
med as (select column_name, avg(x) as median_value from r where pos in (floor((n - 1) / 2.0), ceil((n - 1) / 2.0)) group by 1),
agg as (select column_name, count(*) as n, min(x) as min_value, avg(x) as mean_value, max(x) as max_value from l group by 1),
names as (select unnest({list(_SUMMARY)}) as column_name)
select names.column_name, coalesce(agg.n, 0) as n, min_value, median_value, mean_value, max_value
from names left join agg using (column_name) left join med using (column_name)
"""

_QS = (0.001, 0.005, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.995, 0.999)


def nearest_rank_sql(long_sql: str, columns, qs=_QS) -> str:
    return f"""
l as ({long_sql}),
r as (select column_name, x, row_number() over (partition by column_name order by x) - 1 as pos,
  count(*) over (partition by column_name) as n from l),
grid as (select c as column_name, q from unnest({list(columns)}) t(c), unnest({list(qs)}) u(q))
select g.column_name, g.q, (select r.x from r where r.column_name = g.column_name
   and r.pos = floor((r.n - 1) * g.q + 0.5)) as value
from grid g
"""


QUANTILE_PROFILE_SQL = f"with {PROCESSED_ROWS_SQL}, " + nearest_rank_sql(
    _long(("declared_value", "value_per_m2"), "processed"), ("declared_value", "value_per_m2")
)

_CARD = ("cadastre_id", "street", "neighbourhood", "postal_norm", "postal_prefix", "pattern_code", "use_description")
CARDINALITY_SQL = f"with {PROCESSED_ROWS_SQL} select * from (" + " union all ".join(
    f"select '{c}' as column_name, count(distinct {c}) + max(case when {c} is null then 1 else 0 end) as distinct_with_null, "
    f"count(distinct {c}) as distinct_non_null from processed"
    for c in _CARD
) + ")"

THRESHOLD_SWEEP_SQL = f"""
with d as (select {DERIVED_SQL} from transfers where {SCOPE_PREDICATE_SQL}),
c as (select 'value_per_m2' as measure, unnest([100.0, 250.0, 500.0, 750.0, 1000.0, 1250.0, 1500.0, 1750.0, 2000.0]) as cutoff
  union all select 'value_to_reference', unnest([0.01, 0.05, 0.10, 0.25, 0.50, 0.75]))
select measure, cast(cutoff as double) as cutoff,
  (select count(*) from d where case when c.measure = 'value_per_m2' then d.value_per_m2 else d.value_to_reference end < c.cutoff) as below,
  case when (select count(*) from d) = 0 then 0.0 else 100.0 * (select count(*) from d where case when c.measure = 'value_per_m2' then d.value_per_m2 else d.value_to_reference end < c.cutoff) / (select count(*) from d) end as pct
from c
"""

PRICE_FLOOR_SWEEP_SQL = f"""
with {SCOPE_ROWS_SQL},
f as (select unnest([1.0, 1000.0, 10000.0, 25000.0, 50000.0, 75000.0, 100000.0, 125000.0, 150000.0])::double as floor)
select floor, (select count(*) from scope where declared_value >= floor) as kept,
  (select count(*) from scope) - (select count(*) from scope where declared_value >= floor) as removed,
  100.0 * ((select count(*) from scope) - (select count(*) from scope where declared_value >= floor)) / (select count(*) from scope) as pct_removed
from f
"""

GROUP_SIZE_PROFILE_SQL = f"""
with {SCOPE_ROWS_SQL},
g as (select substr(case when length(cast(postal_code as varchar)) < 8 then lpad(cast(postal_code as varchar), 8, '0') else cast(postal_code as varchar) end, 1, 4) as p, count(*) as size
  from scope where postal_code is not null group by 1),
r as (select size, row_number() over (order by size) - 1 as pos, count(*) over () as n from g)
select count(*) as groups, min(size) as min_size,
  (select avg(size) from r where pos in (floor((n - 1) / 2.0), ceil((n - 1) / 2.0))) as median_size,
  avg(size) as mean_size, max(size) as max_size,
  count(*) filter (where size < 5) as groups_under_5, count(*) filter (where size < 10) as groups_under_10,
  count(*) filter (where size < 20) as groups_under_20, count(*) filter (where size < 50) as groups_under_50
from g
"""

SHEET_ROW_COUNTS_SQL = """
select source_sheet, source_month, count(*) as rows, count(distinct source_file) as files
from transfers group by 1, 2 order by 2, 1
"""

FLAG_OVERLAP_SQL = f"""
with {PROCESSED_ROWS_SQL}
select count(*) as total,
  count(*) filter (where flag_low_unit_value) as low_unit,
  count(*) filter (where flag_below_reference) as below_reference,
  count(*) filter (where flag_low_unit_value and not flag_below_reference) as low_unit_only,
  count(*) filter (where flag_below_reference and not flag_low_unit_value) as below_reference_only,
  count(*) filter (where flag_low_unit_value and flag_below_reference) as both,
  count(*) filter (where coalesce(flag_low_unit_value, false) or coalesce(flag_below_reference, false)) as either,
  count(*) filter (where flag_low_unit_value is null or flag_below_reference is null) as null_flag,
  count(*) filter (where not flag_low_unit_value and not flag_below_reference) as remaining
from processed
"""

SOURCE_AUDIT_SQL = f"""
with {VALID_ROWS_SQL}
select 'processed' as population, count(*) as rows,
  count(*) filter (where source_month <> month(transaction_date)) as month_mismatch,
  count(*) filter (where reference_value_prop = 0) as zero_reference from processed
union all
select 'valid', count(*), count(*) filter (where source_month <> month(transaction_date)),
  count(*) filter (where reference_value_prop = 0) from valid
"""

TOP_CATEGORIES_SQL = f"""
with {PROCESSED_ROWS_SQL},
n as (select neighbourhood as value, count(*) as rows from processed where neighbourhood is not null group by 1),
p as (select postal_prefix as value, count(*) as rows from processed where postal_prefix is not null group by 1),
c as (select pattern_code as code, count(*) as rows from processed where pattern_code is not null group by 1)
select * from (
  select 'neighbourhood' as column_name, cast(row_number() over (order by rows desc, value) as integer) as rank, value, rows from n
  qualify rank <= 15)
union all select * from (
  select 'postal_prefix', cast(row_number() over (order by rows desc, value) as integer) as rank, value, rows from p
  qualify rank <= 20)
union all
select 'pattern_code', cast(row_number() over (order by rows desc, code) as integer), cast(code as varchar), rows from c
"""


def _extreme(name, key, direction, k, extra=""):
    return f"""select * from (select '{name}' as ranking,
  cast(row_number() over (order by {key} {direction}, source_file, source_sheet, source_row) as integer) as rank,
  source_file, source_sheet, source_row, declared_value, built_area, value_per_m2
  from processed where {key} is not null and not isnan({key}) {extra} qualify rank <= {k})"""


EXTREME_ROWS_SQL = f"with {PROCESSED_ROWS_SQL} " + " union all ".join(
    [
        _extreme("lowest_value", "declared_value", "asc", 20),
        _extreme("highest_value", "declared_value", "desc", 20),
        _extreme("lowest_area", "built_area", "asc", 20),
        _extreme("highest_area", "built_area", "desc", 20),
        _extreme("lowest_unit_value", "value_per_m2", "asc", 20),
        _extreme("highest_unit_value", "value_per_m2", "desc", 20),
        _extreme("under_1000_unit_value", "value_per_m2", "asc", 30, "and value_per_m2 < 1000"),
    ]
)

SUSPICIOUS_LABELS_SQL = f"""
with {SCOPE_ROWS_SQL},
m as (select neighbourhood, count(*) as rows from scope
  where upper(neighbourhood) like '%TORRE%' or upper(neighbourhood) like '%BLOCO%'
     or upper(neighbourhood) like '%EDIFICIO%' or upper(neighbourhood) like '%EDIFÍCIO%'
     or upper(neighbourhood) like '%APTO%' or upper(neighbourhood) like '%APART%'
     or upper(neighbourhood) like '%COND%'
  group by 1)
select cast(row_number() over (order by rows desc, neighbourhood) as integer) as rank, neighbourhood, rows
from m qualify rank <= 50
"""

APPROX_EXACT_CARDINALITY_SQL = " union all ".join(
    f"select '{c}' as column_name, count(distinct {c}) as distinct_count from transfers"
    for c in ("cadastre_id", "street", "neighbourhood", "postal_code", "registry_number")
)

ALL_FILINGS_QUANTILE_POSITIONS_SQL = nearest_rank_sql(
    _long(("declared_value", "built_area"), "transfers"), ("declared_value", "built_area")
)
