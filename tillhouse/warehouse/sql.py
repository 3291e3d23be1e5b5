"""Reference DuckDB SQL for the warehouse tables, used by the tests to compute expected results.

`STAGED` and `STAR` start a `with` clause whose CTEs are reused by the SQL in other packages.
"""

STAGED = """
with survivors as (
    select distinct on (row_id) * from order_lines order by all
),
staged as (
    select * replace (trim(customer_name, ' ') as customer_name, trim(product_name, ' ') as product_name),
        sales::decimal(28, 6) as amount,
        date_trunc('month', order_date)::date as month
    from survivors
)"""

STAR_OF_STAGED = """
dim_customer as (
    select row_number() over (order by customer_id) as customer_key,
        customer_id, max(customer_name) as customer_name, max(segment) as segment
    from staged group by customer_id
),
dim_product as (
    select row_number() over (order by product_id) as product_key, product_id,
        max(product_name) as product_name, max(category) as category, max(sub_category) as sub_category
    from staged group by product_id
),
dim_location as (
    select row_number() over (order by country, region, state, city, postal_code) as location_key, *
    from (select distinct city, state, postal_code, region, country from staged)
),
dim_ship_mode as (
    select row_number() over (order by ship_mode) as ship_mode_key, ship_mode from staged group by ship_mode
),
dim_date as (
    select strftime(d, '%Y%m%d')::int as date_key, d::date as date_day, year(d) as year,
        quarter(d) as quarter, month(d) as month, day(d) as day, strftime(d, '%A') as day_name,
        dayofweek(d) as day_of_week, isoyear(d) as iso_year, week(d) as iso_week
    from (
        select unnest(generate_series(min(seen), max(seen), interval 1 day)) as d
        from (select unnest([order_date, ship_date]) as seen from staged)
    )
),
facts as (
    select s.row_id, s.order_id, s.month, s.order_date, s.ship_date, s.ship_date - s.order_date as delay,
        m.*, c.*, p.*, l.*, s.sales, s.amount
    from staged s
    join dim_ship_mode m using (ship_mode)
    join dim_customer c using (customer_id)
    join dim_product p using (product_id)
    left join dim_location l
        on l.country = s.country and l.region = s.region and l.state = s.state and l.city = s.city
        and l.postal_code is not distinct from s.postal_code
    where s.order_date is not null and s.ship_date is not null
),
located as (from facts where location_key is not null),
fact_sales as (
    select row_id, order_id, customer_key, product_key, location_key, ship_mode_key,
        strftime(order_date, '%Y%m%d')::int as order_date_key,
        strftime(ship_date, '%Y%m%d')::int as ship_date_key, sales
    from facts
)"""

STAR = f"{STAGED}, {STAR_OF_STAGED}"


def build_rounded_division_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded to two decimals (half away from zero), or null on division by zero."""
    return (
        f"round((({numerator}) / nullif({denominator}, 0))::decimal(38, 10), 2)::double"
    )


def build_customer_scores_sql(fact_table: str) -> str:
    """Return SQL for the RFM measures, scores and segment of each customer in `fact_table`."""
    return f"""
    select *, case
        when recency_score = 1 and frequency_score = 1 and monetary_score = 1 then 'Champion'
        when frequency_score <= 2 and monetary_score <= 2 then 'Client fidèle'
        when recency_score >= 3 then 'À risque' else 'Standard' end as customer_segment
    from (
        select customer_id, customer_name, segment,
            count(distinct order_id) as frequency, sum(amount)::double as monetary,
            max(order_date) as last_order_date, max(max(order_date)) over () - max(order_date) as recency_days,
            ntile(4) over (order by max(order_date) desc, customer_id) as recency_score,
            ntile(4) over (order by count(distinct order_id) desc, customer_id) as frequency_score,
            ntile(4) over (order by round(sum(amount), 2) desc, customer_id) as monetary_score
        from {fact_table} group by customer_id, customer_name, segment
    )"""


MARTS_OF_STAR = f"""
mart_monthly_sales as (
    select month, sum(amount)::double as total_sales, count(distinct order_id) as total_orders,
        (sum(sum(amount)) over w)::double as cumulative_sales,
        {build_rounded_division_sql("100 * (sum(amount) - lag(sum(amount)) over w)", "lag(sum(amount)) over w")}
            as mom_growth_pct
    from facts group by month window w as (order by month)
),
mart_region_category as (
    select region, category, sum(amount)::double as total_sales,
        count(distinct order_id) as total_orders, count(distinct customer_id) as total_customers,
        rank() over (partition by region order by round(sum(amount), 2) desc) as category_rank_in_region,
        {build_rounded_division_sql("100 * sum(amount)", "sum(sum(amount)) over (partition by region)")}
            as pct_of_region_sales
    from located group by region, category
),
mart_top_products as (
    from (
        select category, sub_category, product_id, product_name,
            sum(amount)::double as total_sales, count(distinct order_id) as total_orders,
            row_number() over (partition by category order by round(sum(amount), 2) desc, product_id)
                as rank_in_category
        from facts group by category, sub_category, product_id, product_name
    ) where rank_in_category <= 10
),
mart_customer_summary as ({build_customer_scores_sql("facts")}),
mart_shipping_performance as (
    select ship_mode, region, count(*) as total_orders,
        {build_rounded_division_sql("sum(delay)", "count(*)")} as avg_ship_delay_days,
        min(delay) as min_ship_delay_days, max(delay) as max_ship_delay_days,
        sum(amount)::double as total_sales
    from located group by ship_mode, region
)"""

WAREHOUSE = f"{STAR}, {MARTS_OF_STAR}"

STG_ORDER_LINES = f"{STAGED} select * exclude (amount, month) from staged"
DIM_CUSTOMER = f"{STAR} from dim_customer"
DIM_PRODUCT = f"{STAR} from dim_product"
DIM_LOCATION = f"{STAR} from dim_location"
DIM_SHIP_MODE = f"{STAR} from dim_ship_mode"
DIM_DATE = f"{STAR} from dim_date"
FACT_SALES = f"{STAR} from fact_sales"
SALES_WIDE_EXPORT = f"""{STAR}
select row_id, order_id, month as order_month, order_date, ship_date, delay as ship_delay_days, ship_mode,
    customer_id, customer_name, segment, product_id, product_name, category, sub_category,
    country, region, state, city, postal_code, sales
from facts"""
MART_MONTHLY_SALES = f"{WAREHOUSE} from mart_monthly_sales"
MART_REGION_CATEGORY = f"{WAREHOUSE} from mart_region_category"
MART_TOP_PRODUCTS = f"{WAREHOUSE} from mart_top_products"
MART_CUSTOMER_SUMMARY = f"{WAREHOUSE} from mart_customer_summary"
MART_SHIPPING_PERFORMANCE = f"{WAREHOUSE} from mart_shipping_performance"
