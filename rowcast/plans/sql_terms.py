"""Shared DuckDB SQL expressions and CTEs for the `_SQL` reference queries.

They favor readability over speed and share no logic with the Spark code they validate.
"""

from collections.abc import Iterable

from rowcast.spec import HEALTH_SURVEY as SPEC


def render_per_field(
    template: str, names: Iterable[str] = SPEC.feature_names, joiner: str = ", "
) -> str:
    """Render a template per field with its header `{name}`, `{column}` and 0-based `{slot}`."""
    return joiner.join(
        template.format(name=name, column=name.lower(), slot=index)
        for index, name in enumerate(names)
    )


def parse_number(text_expr: str) -> str:
    """Return an expression that parses text as a double, yielding null if it is not numeric."""
    number_pattern = r"([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)"
    padded_pattern = rf"(?i)^[ \t-\r]*{number_pattern}[ \t-\r]*$"
    return (
        f"(nullif(regexp_extract({text_expr}, '{padded_pattern}', 1), '')::DOUBLE + 0)"
    )


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def weighted_f1(prediction: str = "prediction") -> str:
    """Return an aggregate expression for the weighted F1 score. Requires a `label` column."""
    terms = (
        f"count_if(label = {k}) * 2.0::DOUBLE * count_if(label = {k} AND {prediction} = {k})"
        f" / greatest(count_if(label = {k}) + count_if({prediction} = {k}), 1)"
        for k in SPEC.classes
    )
    return f"(({' + '.join(terms)}) / nullif(count(*), 0))"


def unpivot(relation: str, names: Iterable[str] = SPEC.feature_names) -> str:
    """Return a subquery that repeats each row once per field, adding `feature` and `value`."""
    features = render_per_field("'{column}'", names)
    values = render_per_field("{column}", names)
    return f"(SELECT *, unnest([{features}]) AS feature, unnest([{values}]) AS value FROM {relation})"


FEATURES = render_per_field("{column}")
KNOWN = render_per_field("{column}", SPEC.known_names)
FEATURE_NAMES = "[" + render_per_field("'{name}'") + "]"
KNOWN_NAMES = "[" + render_per_field("'{name}'", SPEC.known_names) + "]"
CONTINUOUS = (
    "(SELECT unnest(["
    + render_per_field("'{column}'", SPEC.continuous)
    + "]) AS feature)"
)
CLASSES = f"(SELECT unnest({list(SPEC.classes)}) AS class_no)"

IS_SCORABLE = (
    f"coalesce({render_per_field('NOT isnan({column})', joiner=' AND ')}, false)"
)
IS_FINITE = f"coalesce({render_per_field('isfinite({column})', joiner=' AND ')}, false)"
IS_COMPLETE = f"({IS_SCORABLE} AND coalesce(NOT isnan(diabetes_012), false))"
IS_TRAINABLE = f"({IS_FINITE} AND coalesce(diabetes_012 IN (0, 1, 2), false))"

AS_NUMBERS = render_per_field(
    parse_number("{column}") + " AS {column}", SPEC.known_names
)
FIRST_BAD_FEATURE = (
    "CASE "
    + render_per_field(
        "WHEN {column} <> '' AND "
        + parse_number("{column}")
        + " IS NULL THEN '{column}'",
        joiner=" ",
    )
    + " END"
)

# `typed`: all survey rows parsed as numbers. `trainable`: rows valid for training, with `label`.
SURVEY_CTES = f"""
    typed AS (SELECT * REPLACE ({AS_NUMBERS}), {FIRST_BAD_FEATURE} AS bad_feature FROM survey_rows),
    trainable AS (SELECT *, diabetes_012::INT AS label FROM typed WHERE {IS_TRAINABLE})"""

# `headers`: one row per file. `data_lines`: parsed cells. `bound_lines`: one text column per field.
FILES_CTES = rf"""
    split_lines AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            [CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"')
                  ELSE cell END
             FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                AS cells
        FROM csv_lines WHERE line_text <> ''),
    headers AS (
        SELECT file_id, coalesce(any_value(cells) FILTER (is_header), []) AS header,
            count(*) FILTER (NOT is_header) AS n_data_lines
        FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN split_lines USING (file_id)
        GROUP BY file_id),
    data_lines AS (SELECT file_id, line_no, cells FROM split_lines WHERE NOT is_header),
    bound_lines AS (
        SELECT file_id, line_no, header, {render_per_field(
            "cells[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS {column}",
            SPEC.known_names,
        )}
        FROM data_lines JOIN headers USING (file_id))"""


def decode_messages_ctes(topic: str) -> str:
    """Return the CTEs `fields` (last value per JSON key) and `decoded` (numeric features)."""
    return f"""
    objects AS (
        SELECT msg_value, body
        FROM (SELECT DISTINCT msg_value, try(decode(msg_value)) AS body FROM {topic})
        WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
    fields AS (
        SELECT msg_value, key, arg_max(coalesce(value::VARCHAR, 'null'), id) AS text
        FROM objects, json_each(CASE WHEN json_valid(body) THEN body END) GROUP BY ALL),
    numbers AS (
        SELECT msg_value, key, CASE
            WHEN text IN ('"NaN"', '"Infinity"', '"-Infinity"') THEN trim(text, '"')::DOUBLE
            ELSE try_cast(text AS DOUBLE) + 0 END AS number
        FROM fields),
    bodies AS (
        SELECT msg_value, {render_per_field("any_value(number) FILTER (key = '{name}') AS {column}")}
        FROM numbers GROUP BY msg_value),
    decoded AS (SELECT * FROM {topic} LEFT JOIN bodies USING (msg_value))"""


# `scorable`: scorable messages, including duplicates. `finite_records`: deduplicated records whose
# features are all finite.
FEED_CTES = f"""{decode_messages_ctes("feed_messages")},
    scorable AS (SELECT * FROM decoded WHERE {IS_SCORABLE}),
    finite_records AS (SELECT DISTINCT * FROM decoded WHERE {IS_FINITE})"""


def latest_models_subquery(family: str | None = None, count: int = 1) -> str:
    """Return a subquery that selects the most recently saved models."""
    condition = f"model_family = '{family}'" if family else "true"
    order = "saved_at DESC, model_id DESC"
    return (
        f"(SELECT * FROM saved_models WHERE {condition} ORDER BY {order} LIMIT {count})"
    )


# Standardizes the continuous features using the mean and std of a joined `saved_models` row.
SCALED = render_per_field(
    "CASE WHEN {column} IS NULL OR isnan({column}) THEN {column} WHEN {column}_std = 0 THEN 0"
    " ELSE ({column} - {column}_mean) / {column}_std END AS {column}",
    SPEC.continuous,
)


def scored(relation: str, models: str = latest_models_subquery()) -> str:
    """`scored`: each of `rows` under each of `models`. The statement needs `WITH RECURSIVE`."""
    return f"""
    profiles AS MATERIALIZED (
        SELECT row_number() OVER () AS profile, * FROM (SELECT DISTINCT {FEATURES} FROM {relation})),
    vectors AS (
        SELECT profile, model_id, model_family = 'LogisticRegression' AS linear, [{FEATURES}] AS x
        FROM (SELECT * REPLACE ({SCALED}) FROM profiles, {models})),
    walk AS (
        SELECT profile, model_id, x, tree_no, node_no
        FROM vectors JOIN model_nodes USING (model_id) WHERE node_no = 0 AND NOT linear
        UNION ALL
        SELECT profile, model_id, x, tree_no,
            CASE WHEN x[slot + 1] <= threshold THEN left_node ELSE right_node END
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE slot >= 0),
    margins AS (
        SELECT profile, model_id, sum(weight_0 * input) AS m0, sum(weight_1 * input) AS m1,
            sum(weight_2 * input) AS m2
        FROM (SELECT *, CASE WHEN slot < 0 THEN 1 ELSE x[slot + 1] END AS input
              FROM vectors JOIN model_weights USING (model_id) WHERE linear)
        GROUP BY ALL),
    votes AS (
        SELECT profile, model_id, node_no,
            count_0::DOUBLE AS v0, count_1::DOUBLE AS v1, count_2::DOUBLE AS v2
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE slot < 0
        UNION ALL
        SELECT profile, model_id, NULL, exp(m0 - top), exp(m1 - top), exp(m2 - top)
        FROM (SELECT *, greatest(m0, m1, m2) AS top FROM margins)),
    probabilities AS (
        SELECT profile, model_id, min(node_no) AS leaf, avg(v0 / (v0 + v1 + v2)) AS p0,
            avg(v1 / (v0 + v1 + v2)) AS p1, avg(v2 / (v0 + v1 + v2)) AS p2
        FROM votes GROUP BY ALL),
    scored AS (
        SELECT *, CASE WHEN p0 >= greatest(p1, p2) - 1e-12 THEN 0
                       WHEN p1 >= p2 - 1e-12 THEN 1 ELSE 2 END AS prediction
        FROM {relation} JOIN profiles USING ({FEATURES}) JOIN probabilities USING (profile))"""
