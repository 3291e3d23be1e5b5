"""DuckDB reference queries that give the expected results of the incremental loads in tests."""

from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.warehouse.sql import STAGED, STAR

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)

LATEST_CHANGES = """
latest as (
    select distinct on (row_id)
        * replace (trim(customer_name, ' ') as customer_name, trim(product_name, ' ') as product_name)
    from order_changes order by changed_at desc, change_id desc
)"""

MERGED = f"""{STAR}, {LATEST_CHANGES},
merged as (
    select {LINE_COLUMNS_SQL}, null as last_change_id, 'export' as origin from staged anti join latest using (row_id)
    union all
    select {LINE_COLUMNS_SQL}, change_id, if(row_id in (select row_id from staged), 'updated', 'inserted')
    from latest where not is_deleted
),
merged_facts as (
    from merged where customer_id || product_id || ship_mode || order_date || ship_date is not null
)"""

STAGING_MERGE_CHANGES = f"{MERGED} select {LINE_COLUMNS_SQL}, origin from merged"

DIM_CUSTOMER_UPSERT = f"""{STAR},
seen as (
    select customer_id, max(trim(customer_name, ' ')) as customer_name, max(segment) as segment
    from (from staged union all by name from order_changes where not is_deleted)
    where customer_id is not null group by customer_id
)
select row_number() over (order by d.customer_key, customer_id) as customer_key, s.*,
    case
        when d.customer_key is null then 'inserted'
        when [s.customer_name, s.segment] is distinct from [d.customer_name, d.segment] then 'updated'
        else 'unchanged'
    end as status
from seen s left join dim_customer d using (customer_id)"""


def _extended_dimension_sql(name: str, natural_key: str) -> str:
    return f"""(
        select row_number() over (order by max({name}_key), {natural_key}) as {name}_key, {natural_key}
        from (from dim_{name} union all by name select {natural_key} from merged) group by {natural_key}
    )"""


FACT_INCREMENTAL_LOAD = f"""{MERGED}
select row_id, order_id, customer_key, product_key, location_key, ship_mode_key,
    strftime(order_date, '%Y%m%d')::int as order_date_key, strftime(ship_date, '%Y%m%d')::int as ship_date_key,
    sales
from merged_facts f
join {_extended_dimension_sql("customer", "customer_id")} using (customer_id)
join {_extended_dimension_sql("product", "product_id")} using (product_id)
join {_extended_dimension_sql("ship_mode", "ship_mode")} using (ship_mode)
left join {_extended_dimension_sql("location", "country, region, state, city, postal_code")} l
    on l.country = f.country and l.region = f.region and l.state = f.state and l.city = f.city
    and l.postal_code is not distinct from f.postal_code"""

MONTHLY_SALES_RESTATEMENT = f"""{MERGED},
earlier as (select month, sum(amount) as amount, count(distinct order_id) as orders from facts group by 1),
later as (
    select date_trunc('month', order_date)::date as month, sum(sales::decimal(28, 6)) as amount,
        count(distinct order_id) as orders
    from merged_facts group by 1
)
select month, e.amount::double as old_sales, l.amount::double as new_sales,
    coalesce(e.orders, 0) as old_orders, coalesce(l.orders, 0) as new_orders,
    (sum(l.amount) over (order by month))::double as cumulative_sales,
    old_orders <> new_orders or round(e.amount, 2) is distinct from round(l.amount, 2) as restated
from earlier e full join later l using (month)"""

ORDER_LINE_HISTORY = f"""{STAGED},
counted as (
    select distinct on (row_id, changed_at)
        * replace (trim(customer_name, ' ') as customer_name, trim(product_name, ' ') as product_name)
    from order_changes order by change_id desc
),
states as (
    select {LINE_COLUMNS_SQL}, change_id, changed_at, if(is_deleted, null, row({LINE_COLUMNS_SQL})) as line
    from (from staged union all by name from counted)
),
events as (
    from states qualify line is distinct from lag(line) over (partition by row_id order by changed_at nulls first)
)
select row_id, count(line) over so_far as version, {LINE_COLUMNS_SQL.removeprefix("row_id, ")}, change_id,
    changed_at as valid_from, lead(changed_at) over so_far as valid_to, valid_to is null as is_current
from events window so_far as (partition by row_id order by changed_at nulls first) qualify line is not null"""
