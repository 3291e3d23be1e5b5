"""DuckDB reference SQL for the exact matching jobs, used by the tests to verify results.

The queries use all-pairs comparisons, so they are only suitable for small inputs.
"""

from tillhouse.warehouse.sql import STAGED, STAR


def _components_sql(links_sql: str) -> str:
    """Build SQL that maps each `id` to the minimum ID in its connected component, given (`id`, `link`) rows."""
    return f"""
    with recursive seen as ({links_sql}),
    edges as (select distinct a.id as here, b.id as there from seen a join seen b using (link)),
    reach(id, other) as (select id, id from seen union select id, there from reach join edges on other = here)
    select id, min(other) as least_id from reach group by id"""


SIMILAR_PRODUCT_NAMES = f"""{STAR},
words as (
    select product_id, word, count(*) over (partition by product_id) as size
    from (select distinct product_id, unnest(string_split(lower(product_name), ' ')) as word from dim_product)
    where word <> ''
)
select a.product_id as product_a, b.product_id as product_b, count(*) / (a.size + b.size - count(*)) as similarity
from words a join words b on a.word = b.word and a.product_id < b.product_id
group by product_a, product_b, a.size, b.size having similarity >= 0.8"""

_ACCOUNTS = """
select distinct customer_id as id,
    nullif(lower(trim(customer_name, ' ')), '') || chr(0) || nullif(postal_code, '') as link
from order_lines where customer_id is not null"""

CUSTOMER_IDENTITY_GROUPS = f"""
select id as customer_id, least_id as group_id, count(*) over (partition by least_id) as group_size
from ({_components_sql(_ACCOUNTS)})"""

_PRODUCTS = (
    "select distinct product_id as id, nullif(product_name, '') as link from staged"
)

PRODUCT_FAMILIES = f"""{STAGED}
select product_id, least_id as family_id, count(*) over relatives as family_size,
    (sum(sum(amount)) over relatives)::double as family_sales
from ({_components_sql(_PRODUCTS)}) join staged on id = product_id
group by product_id, least_id window relatives as (partition by least_id)"""
