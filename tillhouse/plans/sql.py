"""DuckDB reference queries that compute the expected build results for the tests."""

from tillhouse.incremental.sql import (
    LATEST_CHANGES,
    LINE_COLUMNS_SQL,
    STAGING_MERGE_CHANGES,
)
from tillhouse.plans.diff import IDENTITIES, MONEY_COLUMNS, OUTCOMES
from tillhouse.quality.rules import ACCEPTED, ALL_CHECKS
from tillhouse.quality.sql import check_results
from tillhouse.warehouse.dimensions import KEYED_DIMENSIONS
from tillhouse.warehouse.layers import LAYERS
from tillhouse.warehouse.sql import MARTS_OF_STAR, STAGED, STAR_OF_STAGED, WAREHOUSE


def _amount_sql(table: str) -> str:
    if table.startswith("mart_"):
        return "monetary" if table == "mart_customer_summary" else "total_sales"
    return "null" if table.startswith("dim_") else "sales"


_SIZES = " union all ".join(
    f"""select '{table}' as table_name, {depth} as depth, count(*) as row_count,
        sum({_amount_sql(table)}::decimal(28, 6))::double as total_sales from {table}"""
    for depth, layer in enumerate(LAYERS)
    for table in layer.tables
)

BUILD_FROM_STAGED = f"""
stg_order_lines as (from staged), {STAR_OF_STAGED}, {MARTS_OF_STAR},
built as (
    select table_name, depth, row_count, count(*) filter (not passed) as failed_checks, total_sales
    from ({_SIZES}) join ({check_results(ALL_CHECKS)}) using (table_name) group by all
)"""

WAREHOUSE_BUILD_UNGATED = (
    f"{STAGED}, {BUILD_FROM_STAGED} select * exclude (depth) from built"
)

WAREHOUSE_BUILD_GATED = f"""{STAGED}, {BUILD_FROM_STAGED},
reached as (from built b where not exists (from built e where e.depth < b.depth and e.failed_checks > 0))
select table_name,
    case when r.failed_checks > 0 then 'failed' when r.failed_checks = 0 then 'passed' else 'skipped' end
        as status,
    r.row_count, r.failed_checks, r.total_sales
from built left join reached r using (table_name)"""

_IS_VALID = f"""(
    order_id || order_date || ship_date || customer_id || country || city || state || product_id
        || category || sales is not null
    and ship_mode in {ACCEPTED["ship_mode"]} and region in {ACCEPTED["region"]}
    and (segment is null or segment in {ACCEPTED["segment"]})
) is true"""

VALID_STAGED = f"""
with judged as ({STAGED} select *, {_IS_VALID} as admitted from staged),
staged as (from judged where admitted)"""

WAREHOUSE_BUILD_QUARANTINE = f"""{VALID_STAGED}, {BUILD_FROM_STAGED}
select * exclude (depth) from built
union all select 'quarantine', count(*), 0, sum(amount)::double from judged where not admitted"""


def _substitute_order_lines(source_table: str, sql: str) -> str:
    """Wrap `sql` so that it reads `source_table` in place of order_lines."""
    return f"(with order_lines as (select {LINE_COLUMNS_SQL} from {source_table}) from ({sql}))"


_MEMBERS_EVER = " union all ".join(
    f"select '{dimension.table}', count(*) from (select distinct {', '.join(dimension.identity)} from ever)"
    for dimension in KEYED_DIMENSIONS
)

WAREHOUSE_REFRESH_GATED = f"""
with earlier as materialized ({VALID_STAGED} select {LINE_COLUMNS_SQL} from staged),
feed as (select distinct *, is_deleted or {_IS_VALID} as admitted from order_changes),
applied as (with order_changes as (from feed where admitted), {LATEST_CHANGES} from latest),
later as materialized (
    from earlier anti join applied using (row_id) union all select {LINE_COLUMNS_SQL} from applied where not is_deleted
),
ever as (from earlier union all from later),
grown (table_name, members) as (
    {_MEMBERS_EVER} union all
    select 'dim_date', max(greatest(order_date, ship_date)) - min(least(order_date, ship_date)) + 1 from ever
)
select table_name, e.row_count as old_row_count, coalesce(members, l.row_count) as row_count,
    l.failed_checks, l.total_sales
from {_substitute_order_lines("earlier", WAREHOUSE_BUILD_UNGATED)} e
join {_substitute_order_lines("later", WAREHOUSE_BUILD_UNGATED)} l using (table_name)
left join grown using (table_name)
union all
select 'quarantined_changes', 0, count(*), 0, sum(sales::decimal(28, 6))::double from feed where not admitted"""


def _comparable_rows_sql(table: str) -> str:
    """Build a query for each row's natural key, surrogate keys and other values, with amounts rounded to cents."""
    source = table
    if table == "fact_sales":
        key_columns = ", ".join(
            name
            for dimension in KEYED_DIMENSIONS
            for name in (dimension.key, *dimension.identity)
        )
        source = f"(select row_id, order_id, order_date, ship_date, sales, {key_columns} from facts)"
    return f"""
    select '{table}' as table_name, to_json(row({", ".join(IDENTITIES[table])})) as identity,
        to_json(row(*columns('_key$'))) as keys,
        to_json(row(*columns(lambda name: name not like '%_key' and name not in {MONEY_COLUMNS}))) as content,
        [round(x::decimal(28, 6), 2) for x in list_value(*columns(lambda name: name in {MONEY_COLUMNS}))] as cents
    from (from {source} union all by name select 0 as no_key, null::double as sales where false)"""


_ALL_ROWS = (
    f"{WAREHOUSE}, stg_order_lines as (select {LINE_COLUMNS_SQL} from staged) "
    + " union all ".join(map(_comparable_rows_sql, IDENTITIES))
)

WAREHOUSE_DIFF = f"""
with later as materialized ({STAGING_MERGE_CHANGES}),
judged as (
    select table_name, case
        when o.keys is null then 'added'
        when n.keys is null then 'removed'
        when (o.content, o.cents) is distinct from (n.content, n.cents) then 'changed'
        when o.keys <> n.keys then 'renumbered'
        else 'unchanged' end as outcome
    from ({_ALL_ROWS}) o full join {_substitute_order_lines("later", _ALL_ROWS)} n using (table_name, identity)
)
select table_name, {", ".join(f"count(*) filter (outcome = '{name}') as {name}" for name in OUTCOMES)}
from (select unnest({list(IDENTITIES)}) as table_name) left join judged using (table_name) group by table_name"""
