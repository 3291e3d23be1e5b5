"""DuckDB reference queries for the streaming jobs' final tables, used as expected results in tests."""

from tillhouse.incremental.sql import LATEST_CHANGES, LINE_COLUMNS_SQL, MERGED
from tillhouse.quality.rules import ACCEPTED
from tillhouse.warehouse.sql import STAR

_CHANGES = "changes as (select distinct * from order_changes)"
_SALES = "sum(sales::decimal(28, 6))::double"

STREAM_CHANGE_LOG = f"""with {_CHANGES}
select change_id, row_id, changed_at, is_deleted, order_id, sales, received_at::date as received_date,
    floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::bigint as lag_seconds
from changes"""

STREAM_STAGING_UPSERT = (
    f"{MERGED} select {LINE_COLUMNS_SQL}, last_change_id from merged"
)

STREAM_REGION_MONTHLY_SALES = f"""{MERGED}
select date_trunc('month', order_date)::date as month, region, count(*) as lines, {_SALES} as total_sales
from merged where order_date is not null and region is not null group by all"""

STREAM_CUSTOMER_MEASURES = f"""with {LATEST_CHANGES}
select customer_id, count(*) as lines, count(distinct order_id) as frequency, {_SALES} as monetary,
    max(order_date) as last_order_date
from latest where not is_deleted and customer_id is not null group by all"""

STREAM_INTAKE_WINDOWS = f"""with {_CHANGES}
select time_bucket(interval 15 minute, changed_at) - to_minutes(back) as window_start, region,
    count(*) as changes, count(*) filter (received_at > changed_at + interval 10 minute) as late_changes,
    {_SALES} as total_sales
from (select *, unnest([0, 15, 30, 45]) as back from changes where not is_deleted) group by all"""

STREAM_QUALITY_MONITOR = f"with {_CHANGES}" + " union all ".join(
    f"""select received_at::date as received_date, '{name}' as column_name, '{check}' as check_name,
        count(*) as checked, count(*) filter ({name} {failure_predicate}) as failed
    from changes where not is_deleted group by all"""
    for name, check, failure_predicate in [
        ("order_id", "not_null", "is null"),
        ("sales", "not_null", "is null"),
        *[
            (name, "accepted_values", f"not in {values}")
            for name, values in ACCEPTED.items()
        ],
    ]
)

STREAM_KEY_LOOKUP = f"""{STAR}, {_CHANGES}
select change_id, row_id, customer_key, product_key, ship_mode_key,
    strftime(order_date, '%Y%m%d')::int as order_date_key, sales,
    if(customer_key + product_key + ship_mode_key + order_date_key is null, 'parked', 'matched') as status
from changes
left join dim_customer using (customer_id)
left join dim_product using (product_id)
left join dim_ship_mode using (ship_mode)
where not is_deleted"""

STREAM_SHIP_CONFIRMATIONS = f"""with {_CHANGES},
numbered as (
    select *, row_number() over (partition by row_id order by changed_at, change_id) as n,
        max(changed_at) over () as clock
    from changes
),
closing as (
    select distinct on (row_id) * from numbered where n > 1 and (is_deleted or ship_date is not null) order by n
)
select o.row_id, o.changed_at as opened_at, c.changed_at as closed_at,
    case
        when c.is_deleted then 'cancelled'
        when not c.is_deleted then 'shipped'
        when o.clock > o.changed_at + interval 168 hour then 'overdue'
        else 'waiting'
    end as status
from numbered o left join closing c on o.row_id = c.row_id and c.changed_at <= o.changed_at + interval 168 hour
where o.n = 1 and not o.is_deleted and o.ship_date is null"""
