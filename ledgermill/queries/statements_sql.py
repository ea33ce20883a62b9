"""DuckDB SQL implementations of the statement queries, using windows where Spark uses arrays."""

_WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"
_NUMBER_PATTERN = rf"-?\d{{1,3}}(?:{_WHITESPACE_PATTERN}\d{{3}}){{0,2}},\d\d"
_DATED_LINE_PATTERN = (
    rf"^(\d{{1,2}}){_WHITESPACE_PATTERN}+((?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))"
    rf"{_WHITESPACE_PATTERN}+(\d{{4}})({_WHITESPACE_PATTERN}.*)"
)
_AMOUNTS_PATTERN = rf"^(.*?{_WHITESPACE_PATTERN})({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}+PLN{_WHITESPACE_PATTERN}+({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}+PLN$"
_PAGES = "list_filter(string_split(file_text, chr(12)), lambda page: page <> '')"


def _strip_sql(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_amount_sql(text_expr: str) -> str:
    return f"replace(regexp_replace({text_expr}, '{_WHITESPACE_PATTERN}', '', 'g'), ',', '.')::DECIMAL(12, 2)"


STATEMENT_LINES = f"""
SELECT file_id, line_no, line,
       CASE WHEN line = '' THEN 'blank'
            WHEN starts_with(line, 'Booking date') THEN 'continuation'
            WHEN regexp_matches(line, '^(Transaction (list|date)|Account:|Document on:|Page)')
            THEN 'header'
            WHEN regexp_matches(line, '{_DATED_LINE_PATTERN}') THEN 'dated'
            ELSE 'other' END AS line_kind
FROM (
    SELECT file_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no,
           {_strip_sql("unnest(lines)")} AS line
    FROM (
        SELECT file_id,
               flatten(list_transform({_PAGES}, lambda page: string_split(page, chr(10)))) AS lines
        FROM statement_files
    )
)
"""

_ACCOUNT_IDS = rf"""
SELECT file_id, arg_min(regexp_replace(digits, '\D', '', 'g'), line_no) AS account_id
FROM (
    SELECT *, regexp_extract(line, 'Account:{_WHITESPACE_PATTERN}*(\d(?:\d|{_WHITESPACE_PATTERN})*)', 1) AS digits
    FROM ({STATEMENT_LINES}) WHERE line_no < 5
)
WHERE digits <> '' GROUP BY file_id
"""

_DATED_LINES = rf"""
SELECT file_id, line_no, line,
       try_strptime(regexp_replace(line, '{_DATED_LINE_PATTERN}', '\1 \2 \3'), '%d %b %Y')::DATE AS on_day,
       regexp_extract(regexp_extract(line, '{_DATED_LINE_PATTERN}', 4), '{_AMOUNTS_PATTERN}',
                      ['words', 'amount', 'balance']) AS tail
FROM ({STATEMENT_LINES}) WHERE line_kind = 'dated'
"""

STATEMENT_SCAN = f"""
SELECT file_id, file_name, sha256(file_text) AS file_hash, strlen(file_text) AS file_size_bytes,
       len({_PAGES})::INT AS page_count, account_id
FROM statement_files LEFT JOIN ({_ACCOUNT_IDS}) USING (file_id)
"""

STATEMENT_REJECTS = f"""
SELECT file_id, line_no, line, if(on_day IS NULL, 'bad_date', 'bad_amounts') AS reason
FROM ({_DATED_LINES}) WHERE on_day IS NULL OR tail.amount = ''
"""

STATEMENT_PARSE = rf"""
WITH good AS (
    SELECT *, {_parse_amount_sql("tail.balance")} AS balance_pln,
           regexp_replace(tail.amount, '^-?\d+{_WHITESPACE_PATTERN}', '') AS shorter,
           regexp_replace(shorter, '^\d+{_WHITESPACE_PATTERN}', '') AS shortest
    FROM ({_DATED_LINES}) WHERE on_day IS NOT NULL AND tail.amount <> ''
),
changes AS (
    SELECT *, balance_pln - lag(balance_pln) OVER (PARTITION BY file_id ORDER BY line_no) AS change
    FROM good
),
settled AS (
    SELECT *, CASE change WHEN {_parse_amount_sql("tail.amount")} THEN tail.amount
                          WHEN {_parse_amount_sql("shorter")} THEN shorter
                          WHEN {_parse_amount_sql("shortest")} THEN shortest
                          ELSE tail.amount END AS reading
    FROM changes
),
run_on AS (
    SELECT good.file_id, good.line_no, string_agg(' ' || rest, '' ORDER BY more.line_no) AS rest
    FROM (
        SELECT *, {_strip_sql("line[13:]")} AS rest
        FROM ({STATEMENT_LINES}) WHERE line_kind = 'continuation'
    ) more
    ASOF JOIN good ON more.file_id = good.file_id AND more.line_no > good.line_no
    WHERE rest <> '' GROUP BY 1, 2
)
SELECT file_id, line_no, account_id, on_day AS transaction_date,
       {_strip_sql("tail.words || left(tail.amount, length(tail.amount) - length(reading))")}
           || coalesce(rest, '') AS raw_description,
       {_parse_amount_sql("reading")} AS amount_pln, balance_pln
FROM settled LEFT JOIN run_on USING (file_id, line_no) LEFT JOIN ({_ACCOUNT_IDS}) USING (file_id)
"""

ARRIVALS = """
SELECT *, sha256(file_text) AS file_hash FROM statement_files
WHERE lower(file_name) LIKE '%.pdf' AND NOT contains(file_name, '/')
"""

NEW_FILES = f"""
SELECT file_hash, file_id, file_name, count(*) OVER (PARTITION BY file_hash) AS arrival_count,
       (file_hash IN (SELECT file_hash FROM statement_loads))::INT AS is_retry
FROM ({ARRIVALS})
WHERE file_hash NOT IN (SELECT file_hash FROM statement_loads WHERE load_status <> 'FAILED')
QUALIFY row_number() OVER (PARTITION BY file_hash ORDER BY arrived_at, file_id) = 1
"""
