"""Reference SQL (DuckDB dialect) of the deterministic model-side jobs."""

from quintal.operators.splits_sql import MODEL_ROWS_SQL

RARE_ONEHOT_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + """,
t as (select * from split_rows where split = 'train'),
c as (select 'postal_prefix' as column_name, postal_prefix as category from t
      union all select 'pattern_code', cast(pattern_code as varchar) from t)
select column_name, category, count(*) as train_rows,
  case when count(*) >= 10 then 'own' else 'infrequent' end as bucket
from c where category is not null group by 1, 2 order by 1, 2
"""
)

STANDARD_SCALE_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + """,
t as (select * from split_rows where split = 'train')
select * from (
  select 'built_area' as column_name, avg(built_area) as mean,
    case when coalesce(stddev_pop(built_area), 0) = 0 then 1.0 else stddev_pop(built_area) end as scale from t union all
  select 'property_age', avg(property_age), case when coalesce(stddev_pop(property_age), 0) = 0 then 1.0 else stddev_pop(property_age) end from t union all
  select 'ideal_fraction', avg(ideal_fraction), case when coalesce(stddev_pop(ideal_fraction), 0) = 0 then 1.0 else stddev_pop(ideal_fraction) end from t union all
  select 'transaction_month', avg(transaction_month), case when coalesce(stddev_pop(transaction_month), 0) = 0 then 1.0 else stddev_pop(transaction_month) end from t
)
"""
)

_UNIT = (
    "case when declared_value is null or built_area is null then null::double when built_area = 0 then "
    "case when declared_value > 0 then 'inf'::double when declared_value < 0 then '-inf'::double else 'nan'::double end "
    "else declared_value / built_area end"
)


def _median_sql(value: str, source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"partition by {group}" if group else ""
    return f"""(select {g}avg(v) as m from (
    select {g}{value} as v, row_number() over ({part} order by {value}) - 1 as pos, count(*) over ({part}) as n
    from {source} where {value} is not null) where pos in (floor((n - 1) / 2.0), ceil((n - 1) / 2.0)) {"group by " + group if group else ""})"""


REGRESSION_METRICS_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + f""",
t as (select *, {_UNIT} as unit from split_rows where split = 'train'),
per as {_median_sql('unit', 't', 'postal_prefix')},
overall as {_median_sql('unit', 't', None)},
scored as (select s.split, s.declared_value,
  s.built_area * coalesce(per.m, (select m from overall)) as prediction
  from split_rows s left join per on s.postal_prefix is not distinct from per.postal_prefix),
e as (select split, declared_value, declared_value - prediction as e from scored)
select split, count(*) as rows, avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse,
  case when var_pop(declared_value) = 0 then case when max(abs(e)) = 0 then 1.0 else 0.0 end
    else 1 - avg(e * e) / var_pop(declared_value) end as r2
from e group by 1 order by 1
"""
)

MEDIAN_BASELINE_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + f""",
t as (select * from split_rows where split = 'train'),
med as {_median_sql('declared_value', 't', None)},
v as (select declared_value, declared_value - (select m from med) as e from split_rows where split = 'validation')
select (select count(*) from t) as train_rows, count(*) as validation_rows, (select m from med) as prediction,
  avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse,
  case when var_pop(declared_value) = 0 then case when max(abs(e)) = 0 then 1.0 else 0.0 end
    else 1 - avg(e * e) / var_pop(declared_value) end as r2
from v
"""
)
