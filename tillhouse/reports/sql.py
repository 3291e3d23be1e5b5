"""DuckDB reference SQL for the reports, used for expected results in tests."""

from tillhouse.plans.sql import VALID_STAGED
from tillhouse.warehouse.sql import MARTS_OF_STAR, STAR, STAR_OF_STAGED, WAREHOUSE

_SELECTED = f"""{STAR},
selected as (
    from located where order_date between '2022-03-15' and '2024-02-10'
        and region in ('West', 'East', 'South') and category in ('Furnishings', 'Electronics', 'Stationery')
)"""

_SAVED_FILTER_SELECTED = f"""{STAR},
selected as (
    from report_filters join located on order_date between start_date and end_date
        and list_contains(regions, region) and list_contains(categories, category)
)"""

_KPIS = """sum(amount)::double as total_sales, count(distinct order_id) as total_orders,
    count(distinct customer_id) as total_customers, total_sales / nullif(total_orders, 0) as avg_order_value"""

_ORDER_BY_SALES_DESC = "order by round(sum(amount), 2) desc, product_name, category"

REPORT_FILTER_OPTIONS = f"""{STAR}
select 'min_order_date' as filter_option, 1::bigint as position, min(order_date)::varchar as value from facts
union all select 'max_order_date', 1, max(order_date)::varchar from facts
union all select 'region', row_number() over (order by region), region from dim_location group by region
union all select 'category', row_number() over (order by category), category from dim_product group by category
"""

REPORT_KPIS = f"{_SELECTED} select {_KPIS} from selected"

REPORT_MONTHLY_TREND = f"""{_SELECTED}
select month, sum(amount)::double as total_sales,
    (sum(sum(amount)) over (order by month))::double as cumulative_sales
from selected group by month"""

REPORT_REGION_CATEGORY = f"""{_SELECTED}
select region, category, sum(amount)::double as total_sales from selected group by all"""

REPORT_TOP_PRODUCTS = f"""{_SELECTED}
select row_number() over ({_ORDER_BY_SALES_DESC}) as position, product_name, category, sum(amount)::double as total_sales
from selected group by product_name, category qualify position <= 10"""

REPORT_SEGMENT_COUNTS = f"""{WAREHOUSE}
select customer_segment as segment, count(*) as clients from mart_customer_summary group by customer_segment"""

REPORT_SHIPPING_BY_DELAY = f"""{WAREHOUSE}
select row_number() over (order by avg_ship_delay_days, ship_mode, region) as position, *
from mart_shipping_performance"""

SAVED_FILTER_MONTHLY_TREND = f"""{_SAVED_FILTER_SELECTED}
select filter_id, month, sum(amount)::double as total_sales,
    (sum(sum(amount)) over (partition by filter_id order by month))::double as cumulative_sales
from selected group by filter_id, month"""

SAVED_FILTER_REGION_CATEGORY = f"""{_SAVED_FILTER_SELECTED}
select filter_id, region, category, sum(amount)::double as total_sales from selected group by all"""

SAVED_FILTER_TOP_PRODUCTS = f"""{_SAVED_FILTER_SELECTED}
select filter_id, row_number() over (partition by filter_id {_ORDER_BY_SALES_DESC}) as position,
    product_name, category, sum(amount)::double as total_sales
from selected group by filter_id, product_name, category qualify position <= 10"""

DASHBOARD_REFRESH = f"""{_SAVED_FILTER_SELECTED},
valid as (
    select filter_id from report_filters
    where start_date is not null and end_date is not null and len(regions) > 0 and len(categories) > 0
),
figures as (select filter_id, {_KPIS} from valid left join selected using (filter_id) group by filter_id)
select filter_id, if(total_orders is null, 'invalid', 'ok') as status, figures.* exclude (filter_id)
from report_filters left join figures using (filter_id)"""

DASHBOARD_FROM_STAR = f"""{VALID_STAGED}, {STAR_OF_STAGED}, {MARTS_OF_STAR}
select panel, position, month, region, category, product_name, ship_mode, segment, total_sales, total_orders,
    total_customers, avg_order_value, cumulative_sales, clients, avg_ship_delay_days, min_ship_delay_days,
    max_ship_delay_days, customer_id, customer_name, frequency, monetary, last_order_date, recency_days,
    recency_score, frequency_score, monetary_score, customer_segment
from (
    select 'report_kpis' as panel, 1::bigint as position, {_KPIS} from located having count(*) > 0
    union all by name
    select 'report_monthly_trend' as panel, row_number() over (order by month) as position,
        month, total_sales, cumulative_sales
    from mart_monthly_sales
    union all by name
    select 'report_region_category' as panel, row_number() over (order by region, category) as position,
        region, category, total_sales
    from mart_region_category
    union all by name
    select 'report_top_products' as panel, row_number() over ({_ORDER_BY_SALES_DESC}) as position,
        product_name, category, sum(amount)::double as total_sales
    from located group by product_name, category qualify position <= 10
    union all by name
    select 'report_shipping_by_delay' as panel,
        row_number() over (order by avg_ship_delay_days, ship_mode, region) as position, *
    from mart_shipping_performance
    union all by name
    select 'report_segment_counts' as panel, row_number() over (order by count(*) desc, customer_segment) as position,
        customer_segment as segment, count(*) as clients
    from mart_customer_summary group by customer_segment
    union all by name
    select 'mart_customer_summary' as panel,
        row_number() over (order by round(monetary::decimal(28, 6), 2) desc, customer_id) as position, *
    from mart_customer_summary
)"""
