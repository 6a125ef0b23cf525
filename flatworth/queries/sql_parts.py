"""DuckDB SQL fragments shared by several queries. They favour readability over performance."""

from itertools import combinations, permutations

from flatworth.schemas import (
    ATTRIBUTE_TYPES,
    DOUBLE,
    FEATURES,
    TEXT,
    TRAINING_FILE_SCHEMA,
)

ATTRIBUTES = ", ".join(ATTRIBUTE_TYPES)
VALUES = "rooms_count, floor, floors_count, total_meters, price"
COEFFICIENTS = "intercept, w_rooms_count, w_floor, w_floors_count, w_total_meters"

URL_ID = "coalesce(try_cast(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0)"
ROOM_GROUPS = "src_group IN ('1', '2', '3', '4')"
CITY_RESALE = "location = 'Москва' AND deal_type = 'sale' AND object_type = 'secondary'"
WITHIN_LIMITS = "total_meters <= 90 AND price <= 55000000 AND rooms_count <> -1"
WITHIN_FILE_LIMITS = (
    "total_meters <= 90 AND price <= 55000000 AND rooms_count IS DISTINCT FROM -1"
)
USABLE = "isfinite(0 * total_meters + rooms_count + floor + floors_count + price)"
SPLIT = "if(md5('42:' || url_id) < '33333333', 'test', 'train')"
NEWEST_SNAPSHOT_FIRST = "load_date DESC NULLS LAST, file_name DESC, record_no DESC"
PREDICTION = """(intercept + w_rooms_count * rooms_count + w_floor * floor + w_floors_count * floors_count
    + w_total_meters * total_meters)"""

_MSE = "avg((prediction - price) ** 2)"
R2 = f"if(var_pop(price) = 0, ({_MSE} = 0)::DOUBLE, 1 - {_MSE} / var_pop(price))"
ACCURACY = f"avg(abs(prediction - price)) AS mae, {_MSE} AS mse, sqrt({_MSE}) AS rmse, {R2} AS r2"
DRIFT = f"avg(prediction - price) AS bias, avg(abs(prediction - price)) AS mae, sqrt({_MSE}) AS rmse"

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name, data_type in ATTRIBUTE_TYPES.items()
    if data_type == DOUBLE
)
RAW = f"(SELECT * REPLACE ({_WITHOUT_NAN}) FROM raw_data)"
FEED = f"(SELECT DISTINCT * REPLACE ({_WITHOUT_NAN}), {URL_ID} AS url_id FROM listing_feed)"
RAW_LOAD_BATCH = (
    f"(SELECT * FROM {FEED} WHERE {CITY_RESALE} AND src_group IN ('1', '2', '3'))"
)
SPLIT_ROWS = f"(SELECT *, {SPLIT} AS split FROM processed_data WHERE {USABLE})"


def number(text: str, sql_type: str = "double") -> str:
    """Build SQL that parses ``text`` as a finite decimal number, giving null if it is not a valid ``sql_type``."""
    value = f"try_cast({text} AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    integer_check = "" if sql_type == "double" else f"AND {value} = floor({value})"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}) {integer_check}, try_cast({text} AS {sql_type}), NULL)"


def _parse_snapshot_cell(name: str) -> str:
    text = f"nullif(cells[list_position(names, '{name}')], '')"
    data_type = ATTRIBUTE_TYPES[name]
    return f"{text if data_type == TEXT else number(text, data_type.simpleString())} AS {name}"


_LINES = r"""list_transform(
    regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'),
    lambda line: list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)))"""
_MINUTE_STAMP = r"\d{4}-\d\d-\d\d_\d\d-\d\d"

SNAPSHOT_FILES = f"""(
    SELECT file_name, split_part(file_name, '_', 1) AS src_group,
           try_strptime(regexp_extract(file_name, '{_MINUTE_STAMP}'), '%Y-%m-%d_%H-%M') AS load_date,
           lines[2:] AS records,
           list_transform(lines[1], lambda name: replace(lower(trim(name)), ' ', '_')) AS names,
           CASE WHEN ends_with(file_name, '_combined_sorted.csv') THEN 'skipped'
                WHEN len(lines) = 0 THEN 'empty'
                WHEN len(list_distinct(names)) < len(names) THEN 'colliding_header'
                WHEN list_contains(names, 'url') THEN 'ok' ELSE 'no_url' END AS status
    FROM (SELECT file_name, {_LINES} AS lines FROM snapshot_files))"""

SNAPSHOT_CELLS = f"""(
    SELECT file_name, generate_subscripts(records, 1) AS record_no, src_group, load_date, names,
           unnest(records) AS cells
    FROM {SNAPSHOT_FILES} WHERE status = 'ok')"""

SNAPSHOT_RECORDS = f"""(
    SELECT file_name, record_no, src_group, load_date, {URL_ID} AS url_id, {ATTRIBUTES}
    FROM (SELECT *, {", ".join(map(_parse_snapshot_cell, ATTRIBUTE_TYPES))} FROM {SNAPSHOT_CELLS}))"""

_TRAINING_CELLS = ", ".join(
    f"{number(f'cells[{position}]', field.dataType.simpleString())} AS {field.name}"
    for position, field in enumerate(TRAINING_FILE_SCHEMA, start=1)
)
TRAINING_RECORDS = f"""(
    SELECT file_name, {_TRAINING_CELLS}
    FROM (SELECT file_name, unnest({_LINES}[2:]) AS cells FROM training_files))"""

CATALOGUE = rf"""(
    SELECT *, row_number() OVER (ORDER BY trained_at DESC NULLS LAST, model_name DESC)::INT AS model_rank
    FROM (SELECT *, if(regexp_matches(model_name, '{_MINUTE_STAMP}'),
                       try_strptime(regexp_extract(model_name, '{_MINUTE_STAMP}'), '%Y-%m-%d_%H-%M'),
                       try_strptime(regexp_extract(model_name, '\d{{8}}_\d{{6}}'), '%Y%m%d_%H%M%S')) AS trained_at
          FROM saved_models))"""
SERVED_MODEL = (
    f"(SELECT model_name, {COEFFICIENTS} FROM {CATALOGUE} WHERE model_rank = 1)"
)

REQUESTS = f"""(
    SELECT request_id, received_at, caller,
           CASE WHEN NOT complete THEN 'malformed' WHEN total_floors < storey THEN 'floor_above_total'
                WHEN area < 0 THEN 'negative_area' ELSE 'ok' END AS status,
           if(complete, rooms, NULL) AS rooms_count, if(complete, storey, NULL) AS floor,
           if(complete, total_floors, NULL) AS floors_count, if(complete, area, NULL) AS total_meters
    FROM (SELECT *, {number("(fields ->> 'area')")} AS area, {number("(fields ->> 'rooms')")} AS rooms,
                 {number("(fields ->> 'total_floors')")} AS total_floors,
                 {number("(fields ->> 'floor')")} AS storey,
                 list_count([area, rooms, total_floors, storey]) = 4 AS complete
          FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS fields FROM price_requests)))"""


def format_price_label(kopecks: str) -> str:
    """Build SQL that formats an integer amount in kopecks as a price label."""
    remainder = f"((({kopecks}) % 100000000 + 100000000) % 100000000)"
    millions = f"(({kopecks}) - {remainder}) // 100000000"
    thousands = f"{remainder} // 100000"
    roubles = f"{remainder} % 100000 / 100"
    return f"""CASE WHEN ({kopecks}) = 0 THEN '0.0 руб' WHEN ({kopecks}) <> 0 THEN concat_ws(' ',
        if({millions} > 0, ({millions}) || ' млн', NULL), if({thousands} > 0, ({thousands}) || ' тыс', NULL),
        if({roubles} > 0, ({roubles}) || ' руб', NULL)) END"""


def cap_listings_per_group(records: str, order_by: str = NEWEST_SNAPSHOT_FIRST) -> str:
    """Build SQL that selects the latest record and ``id_rank`` for the 1,500 highest listing IDs in each group.

    ``order_by`` must sort the latest record first.
    """
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY src_group ORDER BY url_id DESC)::INT AS id_rank
        FROM (SELECT * FROM {records}
              QUALIFY row_number() OVER (PARTITION BY src_group, url_id ORDER BY {order_by}) = 1)
        QUALIFY id_rank <= 1500)"""


TRAINING_SET = f"""(
    SELECT src_group, url_id, {VALUES} FROM {cap_listings_per_group(SNAPSHOT_RECORDS)}
    WHERE {ROOM_GROUPS} AND {WITHIN_FILE_LIMITS})"""


def _determinant(columns: list[str]) -> str:
    terms = []
    for permutation in permutations(range(len(FEATURES))):
        sign = "-" if sum(a > b for a, b in combinations(permutation, 2)) % 2 else "+"
        terms.append(
            sign
            + " * ".join(
                f"covar_pop({feature}, {columns[i]})"
                for feature, i in zip(FEATURES, permutation)
            )
        )
    return f"({' '.join(terms)})"


def fit_least_squares(source: str, *keys: str) -> str:
    """Build SQL that fits least squares per group by Cramer's rule, giving the keys, ``n_train`` and coefficients."""
    weights = ", ".join(
        f"{_determinant(['price' if other == name else other for other in FEATURES])}"
        f" / nullif({_determinant(list(FEATURES))}, 0) AS w_{name}, avg({name}) AS {name}"
        for name in FEATURES
    )
    key_list = "".join(f"{key}, " for key in keys)
    return f"""(
        SELECT {key_list} n_train, mean_price - {PREDICTION} AS intercept, COLUMNS('^w_')
        FROM (SELECT {key_list} count(*) AS n_train, 0 AS intercept, avg(price) AS mean_price, {weights}
              FROM {source} GROUP BY ALL))"""


def build_training_report(source: str, split_expr: str = SPLIT) -> str:
    """Build SQL for a one-row report of counts, coefficients and metrics, fitted on the train split of ``source``."""
    return f"""(
        WITH sides AS (SELECT *, if({USABLE}, {split_expr}, 'dropped') AS split FROM {source}),
        model AS {fit_least_squares("(SELECT * FROM sides WHERE split = 'train')")},
        scored AS (SELECT *, {PREDICTION} AS prediction FROM sides, model)
        SELECT CASE WHEN n_train + n_test = 0 THEN 'empty' WHEN n_train + n_test < 10 THEN 'small'
                    ELSE 'ok' END AS status, *, r2 AS test_r2
        FROM model, (SELECT count(*) AS n_dropped FROM sides WHERE split = 'dropped'),
             (SELECT count(*) AS n_test, {ACCURACY} FROM scored WHERE split = 'test'),
             (SELECT {R2} AS train_r2 FROM scored WHERE split = 'train'))"""


def upsert(source: str, order_by: str, keys: str = "url_id") -> str:
    """Build SQL that keeps each key's first row by ``order_by``, updating author, price and area from its last row."""
    latest_values = ", ".join(
        f"last_value({name}) OVER history AS {name}"
        for name in ("author", "price", "total_meters")
    )
    return f"""(
        SELECT {keys}, load_date, {ATTRIBUTES} FROM (
            SELECT * REPLACE ({latest_values}) FROM {source}
            WINDOW history AS (
                PARTITION BY {keys} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            QUALIFY row_number() OVER history = 1))"""


def refresh_processed(raw: str) -> str:
    """Build SQL for the processed table after upserting the qualifying rows of ``raw``."""
    return f"""(
        WITH clean AS (SELECT url_id, {VALUES} FROM {raw} WHERE {WITHIN_LIMITS})
        SELECT * FROM clean UNION ALL SELECT url_id, {VALUES} FROM processed_data ANTI JOIN clean USING (url_id))"""


def overview(raw: str, processed: str) -> str:
    return f"""
        SELECT url_id, load_date, author, r.total_meters AS raw_total_meters, r.price AS raw_price,
               r.url_id IS NOT NULL AS in_raw, p.url_id IS NOT NULL AS in_processed, p.rooms_count, p.floor,
               p.floors_count, if(isnan(p.total_meters), NULL, p.total_meters) AS total_meters, p.price
        FROM {raw} r FULL JOIN {processed} p USING (url_id)"""


_RAW_UNION_BATCH = (
    f"(SELECT * FROM {RAW} UNION ALL BY NAME SELECT * FROM {RAW_LOAD_BATCH})"
)
_ARRIVAL_ORDER = "batch_date NULLS FIRST, src_seq"
LOADED_RAW = upsert(_RAW_UNION_BATCH, _ARRIVAL_ORDER)

# State of the raw and processed tables after each daily run.
_RUNS = "(SELECT DISTINCT batch_date AS run FROM listing_feed)"
RAW_BY_RUN = upsert(
    f"(SELECT * FROM {_RUNS} JOIN {_RAW_UNION_BATCH} ON coalesce(batch_date <= run, true))",
    _ARRIVAL_ORDER,
    "run, url_id",
)
PROCESSED_BY_RUN = f"""(
    WITH written AS (
        SELECT run AS written_on, url_id, {VALUES} FROM {RAW_BY_RUN} WHERE {WITHIN_LIMITS}
        UNION ALL SELECT DATE '0001-01-01', url_id, {VALUES} FROM processed_data)
    SELECT run, written.* FROM (SELECT * FROM {_RUNS}, (SELECT DISTINCT url_id FROM written)) wanted
    ASOF JOIN written ON wanted.url_id = written.url_id AND run >= written_on)"""


def find_nearest_neighbours(queries: str, key: str, candidates: str) -> str:
    """Build SQL that finds the five nearest candidates for each query with a brute-force cross join."""
    scales = ", ".join(
        f"coalesce(nullif(stddev_pop({name}), 0), 1) AS {name}" for name in FEATURES
    )
    squared_distance = " + ".join(
        f"((q.{name}::DOUBLE - c.{name}) / s.{name}) ** 2" for name in FEATURES
    )
    return f"""(
        SELECT query_key, generate_subscripts(nearest, 1)::INT AS neighbour_rank, unnest(nearest, recursive := true)
        FROM (SELECT query_key,
                     min({{'rounded': round(squared, 9), 'url_id': url_id, 'price': price, 'distance': sqrt(squared)}},
                         5) AS nearest
              FROM (SELECT q.{key} AS query_key, c.url_id, c.price, {squared_distance} AS squared
                    FROM {queries} q, {candidates} c, (SELECT {scales} FROM {candidates}) s)
              GROUP BY query_key))"""
