"""DuckDB reference SQL for the analytics jobs, used to compute expected results in tests.

The queries favour simplicity over performance and are only suitable for small inputs.
"""

from tillhouse.warehouse.sql import (
    STAGED,
    STAR,
    build_customer_scores_sql,
    build_rounded_division_sql,
)


def _date_spine_sql(
    table: str, group_cols: str, date_col: str, interval_unit: str, alias: str
) -> str:
    """Build SQL for a date spine with one row per group and period across the table's date range."""
    return f"""(
        select {group_cols}, unnest(generate_series(first, last, interval 1 {interval_unit}))::date as {alias}
        from (select distinct {group_cols}, min({date_col}) over () as first, max({date_col}) over () as last from {table})
    )"""


MONTHLY_CATEGORY_GROWTH = f"""{STAR},
months as (
    select g.*, coalesce(sum(amount), 0) as amount
    from {_date_spine_sql("located", "region, category", "month", "month", "month")} g
    left join located f on f.region = g.region and f.category is not distinct from g.category and f.month = g.month
    group by all
)
select region, category, month, amount::double as total_sales,
    (sum(amount) over (partition by region, category, year(month) order by month))::double as ytd_sales,
    earlier::double as prior_year_sales, {build_rounded_division_sql("100 * (amount - earlier)", "earlier")} as yoy_growth_pct
from (select *, lag(amount, 12) over (partition by region, category order by month) as earlier from months)"""

DAILY_SALES_MOVING_AVERAGE = f"""{STAR},
days as (
    select country, state, date_day, coalesce(sum(amount), 0) as amount, count(distinct order_id) as total_orders
    from {_date_spine_sql("located", "country, state", "order_date", "day", "date_day")}
    left join (select *, order_date as date_day from located) using (country, state, date_day) group by all
)
select country, state, date_day, amount::double as total_sales, total_orders,
    avg(amount) over (w rows 6 preceding) as avg_7d, avg(amount) over (w rows 27 preceding) as avg_28d
from days window w as (partition by country, state order by date_day)"""

WEEKLY_SALES_BY_SEGMENT = f"""{STAR}
select isoyear(order_date) as iso_year, week(order_date) as iso_week, segment,
    date_trunc('week', order_date)::date as week_start, sum(amount)::double as total_sales,
    (sum(amount) filter (isodow(order_date) > 5))::double as weekend_sales,
    count(distinct order_id) as total_orders, count(distinct customer_id) as total_customers
from facts group by all"""

_CUBE_DIMENSIONS = ("order_year", "region", "category", "segment")
SALES_CUBE = f"""{STAR}
select concat_ws(',', {", ".join(f"if(grouping({dim}) = 0, '{dim}', null)" for dim in _CUBE_DIMENSIONS)}) as grouped_by,
    {", ".join(_CUBE_DIMENSIONS)}, count(*) as lines, sum(amount)::double as total_sales,
    count(distinct order_id) as total_orders, count(distinct customer_id) as total_customers
from (select *, year(order_date) as order_year from located)
group by cube ({", ".join(_CUBE_DIMENSIONS)}) having count(*) > 0"""

CUSTOMER_SEGMENT_HISTORY = f"""{STAGED},
used as (from staged where customer_id is not null and order_date is not null and segment is not null),
starts as (
    select customer_id, max(segment) as segment, order_date as valid_from from used group by customer_id, order_date
    qualify max(segment) is distinct from lag(max(segment)) over (partition by customer_id order by order_date)
),
versions as (
    select customer_id, row_number() over w as version, segment, valid_from, lead(valid_from) over w as valid_to
    from starts window w as (partition by customer_id order by valid_from)
)
select v.*, valid_to is null as is_current, count(*) as lines
from versions v join used u using (customer_id)
where u.order_date >= valid_from and (valid_to is null or u.order_date < valid_to) group by all"""

_CUSTOMER_ORDERS_CTE = """with visits as (
    select customer_id, order_date, min(order_date) over (partition by customer_id) as first_date,
        max(order_date) over () as last_date
    from order_lines where customer_id is not null and order_date is not null group by customer_id, order_date
)"""

CUSTOMER_COHORT_RETENTION = f"""{_CUSTOMER_ORDERS_CTE},
cohorts as (
    select date_trunc('month', first_date)::date as cohort_month, count(distinct customer_id) as cohort_size,
        max(last_date) as last_date
    from visits group by 1
)
select cohort_month, months_since, cohort_size, count(distinct customer_id) as active_customers,
    active_customers / cohort_size as retention
from (select *, unnest(generate_series(date_diff('month', cohort_month, last_date))) as months_since from cohorts)
left join visits on date_trunc('month', first_date) = cohort_month
    and date_diff('month', first_date, order_date) = months_since
group by cohort_month, months_since, cohort_size"""

ROLLING_ACTIVE_CUSTOMERS = f"""{_CUSTOMER_ORDERS_CTE}
select date_day, count(distinct customer_id) filter (first_date = date_day) as new_customers,
    count(distinct customer_id) filter (order_date > date_day - 30) as active_30d,
    count(distinct customer_id) filter (order_date > date_day - 90) as active_90d,
    count(distinct customer_id) as active_365d
from (select unnest(generate_series(min(order_date), max(order_date), interval 1 day))::date as date_day from visits)
left join visits on order_date between date_day - 364 and date_day group by date_day"""

CUSTOMER_ORDER_SEQUENCE = f"""{STAR}
select customer_id, order_id, order_date, amount::double as order_value, row_number() over w as order_number,
    order_date - lag(order_date) over w as days_since_previous, (sum(amount) over w)::double as lifetime_sales
from (
    select customer_id, order_id, min(order_date) as order_date, sum(amount) as amount
    from facts where order_id is not null group by all
) window w as (partition by customer_id order by order_date, order_id)"""

RFM_SEGMENT_MIGRATION = f"""{STAR}
select coalesce(e.customer_segment, 'New') as from_segment, l.customer_segment as to_segment, count(*) as customers
from ({build_customer_scores_sql("facts")}) l
left join ({build_customer_scores_sql("(from facts where order_date <= '2023-12-31')")}) e using (customer_id) group by all"""

PRODUCT_ABC_CLASSES = f"""{STAR},
ranked as (
    select product_id, sum(amount) as own, row_number() over w as sales_rank, sum(sum(amount)) over w as through,
        sum(sum(amount)) over () as whole
    from facts group by product_id having round(sum(amount), 2) > 0
    window w as (order by round(sum(amount), 2) desc, product_id)
)
select product_id, own::double as total_sales, sales_rank, through / whole as cumulative_share,
    case when through - own < 0.8 * whole then 'A' when through - own < 0.95 * whole then 'B' else 'C' end
        as abc_class
from ranked"""

MONTHLY_TOP_PRODUCTS = f"""{STAR},
ranked as (
    select month, product_id, category, sum(amount)::double as total_sales,
        row_number() over (partition by month, category order by round(sum(amount), 2) desc, product_id)
            as rank_in_category
    from facts group by month, product_id, category
)
select r.*, p.rank_in_category as previous_rank
from ranked r left join ranked p on p.product_id = r.product_id and p.month = r.month - interval 1 month
where r.rank_in_category <= 10"""

OPEN_ORDER_BACKLOG = f"""{STAGED},
used as (from staged where region is not null and order_date is not null and (ship_date < order_date) is not true)
select g.region, date_day, count(*) filter (order_date = date_day) as ordered_lines,
    count(*) filter (ship_date = date_day) as shipped_lines,
    count(row_id) filter (ship_date is distinct from date_day) as open_lines,
    count(distinct order_id) filter (ship_date is distinct from date_day) as open_orders
from {_date_spine_sql("used", "region", "order_date", "day", "date_day")} g
left join used u on u.region = g.region and date_day between order_date and coalesce(ship_date, 'infinity')
group by all"""

SHIPPING_DELAY_PERCENTILES = f"""{STAR}
select ship_mode, region, order_year, len(delays) as lines, len([d for d in delays if d < 0]) as negative_lines,
    {", ".join(f"delays[ceil(lines * 0.{percent})::bigint] as p{percent}_days" for percent in (50, 90, 99))}
from (
    select ship_mode, region, year(order_date) as order_year, list(delay order by delay) as delays
    from located group by all
)"""

PRODUCT_PAIR_AFFINITY = """
with items as (
    select order_id, product_id, count(*) over (partition by product_id) as orders
    from order_lines where order_id is not null and product_id is not null group by order_id, product_id
)
select a.product_id as product_a, b.product_id as product_b, count(*) as pair_orders,
    a.orders as orders_a, b.orders as orders_b,
    pair_orders / orders_a as confidence_a_to_b, pair_orders / orders_b as confidence_b_to_a,
    pair_orders * (select count(distinct order_id) from items) / (orders_a * orders_b) as lift
from items a join items b on a.order_id = b.order_id and a.product_id < b.product_id
group by product_a, product_b, orders_a, orders_b having count(*) >= 3"""

FREQUENT_SUB_CATEGORY_SETS = """
with recursive items as (
    select distinct order_id, sub_category from order_lines where order_id is not null and sub_category is not null
),
baskets as (select count(distinct order_id) as n from items),
found(members, order_ids) as (
    select []::varchar[], list(distinct order_id) from items
    union all
    select members || [sub_category], list(order_id)
    from (select members, unnest(order_ids) as order_id from found) join items using (order_id)
    where len(members) = 0 or sub_category > members[-1]
    group by members, sub_category having count(*) >= 5 and 1000 * count(*) >= (from baskets)
)
select array_to_string(members, '|') as sub_categories, len(members) as set_size, len(order_ids) as orders,
    orders / (from baskets) as support
from found where len(members) > 0"""

CUSTOMER_SALES_BRIDGE = f"""{STAR},
years as (
    select region, customer_id, year(order_date) as order_year, coalesce(sum(amount), 0) as spent
    from located group by all
),
prior as (select region, customer_id, order_year + 1 as order_year, spent as had_spent from years)
select region, order_year,
    coalesce(sum(had_spent), 0)::double as prior_sales,
    coalesce(sum(spent) filter (had_spent is null), 0)::double as gained_sales,
    sum(greatest(spent - had_spent, 0))::double as grown_sales,
    sum(least(spent - had_spent, 0))::double as shrunk_sales,
    coalesce(-sum(had_spent) filter (spent is null), 0)::double as lost_sales,
    coalesce(sum(spent), 0)::double as total_sales,
    count(*) - count(had_spent) as gained_customers, count(*) - count(spent) as lost_customers
from years full join prior using (region, customer_id, order_year)
where order_year <= (select max(order_year) from years) group by all"""

REPEAT_PURCHASE_CURVE = """
with customers as (
    select list_sort(list(distinct order_date)) as days, max(max(order_date)) over () as last_day
    from order_lines where customer_id is not null and order_date is not null group by customer_id
),
steps as (
    select year(days[1]) as cohort_year, (coalesce(days[2], last_day) - days[1] + 6) // 7 as weeks,
        count(*) as ended, count(days[2]) as returned
    from customers group by all
)
select cohort_year, weeks, waiting, returned,
    1 - product(1 - returned / waiting) over (partition by cohort_year order by weeks) as share_returned
from (select *, (sum(ended) over (partition by cohort_year order by weeks desc))::bigint as waiting from steps)
where returned > 0"""

SALES_CONCENTRATION = f"""{STAR},
ranked as (
    select region, sum(amount) as spent, row_number() over best_first as place,
        sum(sum(amount)) over best_first as through, count(*) over (partition by region) as customers
    from located group by region, customer_id having round(sum(amount), 2) > 0
    window best_first as (partition by region order by sum(amount) desc, customer_id)
)
select region, customers, sum(spent)::double as total_sales,
    sum(2 * through - spent)::double / sum(spent)::double / customers - 1 as gini,
    sum(spent) filter (place <= ceil(customers / 100)) / sum(spent)::double as top_1_pct_share,
    sum(spent) filter (place <= ceil(customers / 10)) / sum(spent)::double as top_10_pct_share,
    sum(spent) filter (place <= ceil(customers / 5)) / sum(spent)::double as top_20_pct_share
from ranked group by region, customers"""
