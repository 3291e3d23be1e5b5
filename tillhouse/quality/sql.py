"""DuckDB reference SQL for the data quality checks and audits, used for expected results in tests."""

from collections.abc import Iterable

from tillhouse.quality import checks, rules
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.warehouse.sql import STAGED, STAR, WAREHOUSE


def _failures_sql(check: checks.Check) -> str:
    table, column = check.table, check.column
    return {
        checks.UNIQUE: f"select {column} from {table} group by {column} having count({column}) > 1",
        checks.NOT_NULL: f"from {table} where {column} is null",
        checks.ACCEPTED_VALUES: f"select distinct {column} from {table} where {column} not in {check.accepted}",
        checks.RELATIONSHIPS: f"""from {table} c anti join {check.parent_table} p
            on c.{column} = p.{check.parent_column} where c.{column} is not null""",
    }[check.name]


def check_results(checks_to_run: Iterable[checks.Check]) -> str:
    """Build a query that runs each check independently and unions the results."""
    return " union all ".join(
        f"""select '{check.table}' as table_name, '{check.column}' as column_name,
        '{check.name}' as check_name, count(*) as failures, count(*) = 0 as passed from ({_failures_sql(check)})"""
        for check in checks_to_run
    )


CHECKS_STAGING = (
    f"{STAGED}, stg_order_lines as (from staged) {check_results(rules.STAGING_CHECKS)}"
)
CHECKS_STAR = f"{STAR} {check_results(rules.STAR_CHECKS)}"
CHECKS_MARTS = f"{WAREHOUSE} {check_results(rules.MART_CHECKS)}"

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(distinct [{name}]) > 1, '{name}', null)" for name in LINE_COLUMNS
)
DUPLICATE_ROW_IDS = f"""
select row_id, count(*) as copies, count(distinct l) as versions,
    concat_ws(',', {_DIFFERING_COLUMNS}) as differing_columns
from order_lines l group by row_id having count(*) > 1"""

UNACCEPTED_VALUES = STAGED + " union all ".join(
    f"""select '{name}' as column_name, {name} as value, count(*) as lines,
        sum(amount)::double as total_sales, min(row_id) as first_row_id
    from staged where {name} not in {values} group by {name}"""
    for name, values in rules.ACCEPTED.items()
)


def _column_profile_sql(name: str) -> str:
    is_text = name not in ("row_id", "order_date", "ship_date", "sales")
    padded_rows_expr = (
        f"count(*) filter ({name} like ' %' or {name} like '% ')"
        if is_text
        else "null::bigint"
    )
    max_length_expr = f"max(length({name}))" if is_text else "null::bigint"
    return f"""
    select '{name}' as column_name, count(*) as total_rows, count(*) - count({name}) as null_rows,
        count(distinct {name}) as distinct_values,
        count(distinct {name}) filter (copies > 1) as repeated_values,
        {padded_rows_expr} as padded_rows, {max_length_expr} as max_length
    from (select {name}, count(*) over (partition by {name}) as copies from order_lines)"""


COLUMN_PROFILE = " union all ".join(map(_column_profile_sql, LINE_COLUMNS))

SALES_OUTLIERS = f"""{STAGED}
select row_id, product_id, sales, middle::double as median_sales, product_lines, sales / middle as ratio
from (
    select *, median(amount) over product as middle, count(*) over product as product_lines
    from staged where product_id is not null and sales > 0 window product as (partition by product_id)
) where product_lines >= 5 and amount > 20 * middle"""

ORPHAN_CHANGES = (
    f"{STAR}, changes as (select distinct * from order_changes where not is_deleted)"
    + (
        " union all ".join(
            f"""select '{name}' as column_name, c.{name}::varchar as value, count(*) as changes,
            min(change_id) as first_change_id
        from changes c anti join {dim_table} d on c.{name} = d.{dim_column} where c.{name} is not null group by all"""
            for name, dim_table, dim_column in [
                ("customer_id", "dim_customer", "customer_id"),
                ("product_id", "dim_product", "product_id"),
                ("ship_mode", "dim_ship_mode", "ship_mode"),
                ("order_date", "dim_date", "date_day"),
                ("ship_date", "dim_date", "date_day"),
            ]
        )
    )
)

ATTRIBUTE_CONFLICTS = STAGED + " union all ".join(
    f"""select '{name}' as attribute, {entity_key} as entity_id, count(distinct {name}) as variants,
        chosen as chosen_value, first({name} order by order_date desc, row_id desc) as latest_value,
        count(*) filter ({name} <> chosen) as overridden_lines
    from (select *, max({name}) over (partition by {entity_key}) as chosen from staged)
    where {entity_key} is not null and {name} is not null group by {entity_key}, chosen having variants > 1"""
    for entity_key, name in [
        ("customer_id", "customer_name"),
        ("customer_id", "segment"),
        ("product_id", "product_name"),
        ("product_id", "category"),
        ("product_id", "sub_category"),
    ]
)

INCONSISTENT_ORDERS = f"""{STAGED}
select order_id, count(*) as lines, count(distinct customer_id) as customers,
    count(distinct order_date) as order_dates, count(distinct ship_mode) as ship_modes,
    count(distinct month) as months, sum(amount)::double as total_sales
from staged where order_id is not null
group by order_id having customers > 1 or order_dates > 1 or ship_modes > 1"""

_NULL_COLUMN_NAMES = ", ".join(
    f"if({name} is null, '{name}', null)"
    for name in "customer_id product_id ship_mode order_date ship_date city state region country".split()
)
LOST_LINES_AUDIT = f"""{STAR}
select row_id, order_id, if(row_id in (select row_id from facts), 'regional_marts', 'fact') as lost_from,
    concat_ws(',', {_NULL_COLUMN_NAMES}) as null_columns, sales
from staged anti join located using (row_id)"""

LAYER_RECONCILIATION = STAR + " union all ".join(
    f"""select '{layer}' as layer, date_trunc('month', order_date)::date as month, count(*) as lines,
        count(distinct order_id) as total_orders, sum(sales::decimal(28, 6))::double as total_sales
    from {table} group by 2"""
    for layer, table in {
        "raw": "order_lines",
        "staged": "staged",
        "fact": "facts",
        "regional": "located",
    }.items()
)

LOCATION_REPAIR = rf"""{STAGED},
coded as (
    select row_id,
        if(regexp_full_match(postal_code, '\d{{1,4}}'), lpad(postal_code, 5, '0'), postal_code) as postal_code,
        struct_pack(country, region, state, city) as place,
        (city || state || country is not null and region in ('South', 'West', 'Central', 'East')) is true
            as sound
    from staged
),
usual as (
    select postal_code, place from coded where sound group by postal_code, place
    qualify row_number() over (partition by postal_code order by count(*) desc, place) = 1
)
select row_id, postal_code, unnest(coalesce(usual.place, coded.place)), usual.place is not null as repaired
from coded left join usual using (postal_code) where not sound"""

RESUBMITTED_LINES = f"""{STAGED}
select order_id, product_id, sales, count(*) as lines, min(row_id) as first_row_id, max(row_id) as last_row_id,
    (sum(amount) - min(amount))::double as excess_sales
from staged where order_id || product_id || sales is not null group by order_id, product_id, sales having lines > 1"""

MONTHLY_MIX_DRIFT = f"""{STAGED},
counts as (
    select month, column_name, value, count(*) as lines
    from (
        select month, unnest(['ship_mode', 'region', 'segment', 'category']) as column_name,
            unnest([ship_mode, region, segment, category]) as value
        from staged
    ) group by all
),
gains as (
    select column_name, m.month, value, coalesce(sum(lines) filter (c.month = m.month), 0) as own,
        sum(lines) - own as usual
    from (select distinct month from staged) m join counts c on c.month between m.month - interval 12 month and m.month
    group by column_name, m.month, value
)
select column_name, month, sum(own)::bigint as lines, sum(abs(gain)) / 2 as drift,
    first(value order by gain desc, value desc) as most_gained_value, max(gain) as gained_share
from (
    select *, own / sum(own) over w - usual / nullif(sum(usual) over w, 0) as gain
    from gains window w as (partition by column_name, month)
) where gain is not null group by all"""
