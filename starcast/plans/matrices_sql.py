"""DuckDB SQL equivalents of the queries in `plans.matrices`."""

from starcast.plans.features_sql import FEATURE_LIST, FEATURES_FULL
from starcast.plans.profiles_sql import finite


def decimal(text_expr: str) -> str:
    """Return a SQL expression that parses a string as a finite decimal number, or gives null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({text_expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN {finite(cast_expr)} END"


_MATRIX_LINES = f"""
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY file_pos) AS row_no, file_pos,
       [{decimal("field")} FOR field IN string_split(line, ',')[:10]] AS numbers,
       list_count(numbers) = 10 AS valid
FROM (SELECT 'train' AS dataset, file_pos, line FROM matrix_train
      UNION ALL SELECT 'test', file_pos, trim(line, '''') FROM matrix_test)
"""

_NUMBERS = ", ".join(
    f"CASE WHEN valid THEN numbers[{i + 1}] END AS f{i}" for i in range(10)
)

LOAD_FEATURE_MATRIX = (
    f"SELECT dataset, row_no, valid, {_NUMBERS} FROM ({_MATRIX_LINES})"
)

MATRIX_LABELS = f"""
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY file_pos) AS row_no,
       file_pos, label
FROM (SELECT 'train' AS dataset, file_pos, {decimal("line")} AS label FROM matrix_labels
      UNION ALL SELECT 'test', file_pos, {finite("stars")} FROM val_ratings
                WHERE user_id IS DISTINCT FROM 'user_id')
"""

ALIGN_MATRIX_LABELS = f"""
SELECT dataset, row_no, m.file_pos AS matrix_pos, l.file_pos AS label_pos, label,
       CASE WHEN m.file_pos IS NULL OR l.file_pos IS NULL THEN 'unpaired'
            WHEN NOT valid THEN 'bad_features'
            WHEN label IS NULL THEN 'bad_label'
            ELSE 'ok' END AS status
FROM ({_MATRIX_LINES}) m FULL JOIN ({MATRIX_LABELS}) l USING (dataset, row_no)
"""

MATRIX_EXAMPLES = f"""
SELECT dataset, row_no, {FEATURE_LIST}, label AS stars
FROM ({ALIGN_MATRIX_LABELS}) JOIN ({LOAD_FEATURE_MATRIX}) USING (dataset, row_no)
WHERE status = 'ok'
"""

EXPORT_FEATURE_MATRIX = f"""
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY file_pos) AS row_no,
       {FEATURE_LIST}, stars AS label
FROM ({FEATURES_FULL})
WHERE complete AND stars IS NOT NULL
"""


def _sine_layer(
    layer: int, n_inputs: int, n_units: int, activation_template: str
) -> str:
    """Return a CTE for a dense layer on `x`; the template applies the bias and activation."""
    weights_expr = f"[sin({layer} + 3 * i + 7 * j + i * j) / sqrt({n_inputs}) FOR i IN range({n_inputs})]"
    return f"""layer_{layer} AS (
    SELECT row_no, list({activation_template.format("list_inner_product(x, weights)")} ORDER BY j) AS x
    FROM (SELECT *, unnest(range({n_units})) AS j FROM layer_{layer - 1})
    JOIN (SELECT j, {weights_expr} AS weights FROM range({n_units}) units(j)) USING (j)
    GROUP BY row_no)"""


DENSE_FORWARD_PASS = f"""
WITH layer_0 AS (
    SELECT row_no, numbers AS x FROM ({_MATRIX_LINES}) WHERE dataset = 'test' AND valid),
{_sine_layer(1, 10, 128, "greatest(0.1 + {}, 0)")},
{_sine_layer(2, 128, 64, "greatest(0.1 + {}, 0)")},
{_sine_layer(3, 64, 32, "greatest(0.1 + {}, 0)")},
{_sine_layer(4, 32, 1, "3 + {}")}
SELECT row_no, x[1] AS prediction FROM layer_4
"""
