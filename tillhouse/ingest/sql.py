"""Reference implementation of CSV parsing in DuckDB SQL, used by the tests to verify results."""

from tillhouse.sources.schemas import LINE_COLUMNS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _iso_date_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), try_strptime({expr}, '%Y-%m-%d')::date, null)"


def _day_first_date_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}'), try_strptime({expr}, '%d/%m/%Y')::date, null)"


RECORDS_CTE = rf"""
with split as (
    select *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{17}}') as well_formed,
        [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
            for x in regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] as f
    from export_lines
),
records as (
    select *,
        coalesce({_iso_date_sql("f[3]")}, {_day_first_date_sql("f[3]")}) as order_date,
        coalesce({_iso_date_sql("f[4]")}, {_day_first_date_sql("f[4]")}) as ship_date,
        case
            when line_no <= 1 then 'header'
            when line_text = '' then 'blank'
            when not well_formed then 'malformed'
            when f[1] is null or not regexp_full_match(f[1], '\d{{1,18}}') then 'bad_row_id'
            when f[3] is not null and order_date is null or f[4] is not null and ship_date is null
                then 'bad_date'
            when not regexp_full_match(f[18], '-?\d+(\.\d+)?') then 'bad_sales'
            else 'accepted'
        end as outcome
    from split
)"""

CSV_INGEST_AUDIT = f"""{RECORDS_CTE}
select file_name, outcome, count(*) as lines, min(line_no) as first_line_no from records group by all"""

CSV_TYPE_INFERENCE = rf"""{RECORDS_CTE},
counted as (
    select file_name, column_name, count(v) as filled,
        count(*) filter (regexp_full_match(v, '0\d+')) as padded,
        count(*) filter (regexp_full_match(v, '-?\d{{1,18}}')) as whole,
        count(*) filter (regexp_full_match(v, '-?\d{{1,18}}(\.\d+)?')) as numbers,
        count({_iso_date_sql("v")}) as iso, count({_day_first_date_sql("v")}) as day_first
    from (
        select file_name, unnest({list(LINE_COLUMNS)}) as column_name, unnest(f) as v
        from split where line_no > 1 and well_formed
    ) group by all
)
select file_name, column_name, filled,
    case
        when filled = 0 or padded > 0 then 'string'
        when whole >= 0.95 * filled then 'bigint'
        when numbers >= 0.95 * filled then 'double'
        when iso >= 0.95 * filled then 'date_iso'
        when day_first >= 0.95 * filled then 'date_day_first'
        else 'string'
    end as inferred_type,
    filled - case inferred_type when 'bigint' then whole when 'double' then numbers when 'date_iso' then iso
        when 'date_day_first' then day_first else filled end as misfits
from counted"""

CSV_MISSING_ROW_IDS = f"""{RECORDS_CTE},
ids as (select distinct try_cast(f[1] as bigint) as id from records where outcome = 'accepted')
select id + 1 as first_missing, next - 1 as last_missing, next - id - 1 as missing
from (select id, lead(id) over (order by id) as next from ids) where next > id + 1"""
