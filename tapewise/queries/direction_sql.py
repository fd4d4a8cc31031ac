"""DuckDB SQL for the majority-class baseline, the only direction model expressible in SQL."""

from tapewise.queries.datasets_sql import BASIC_DATASET
from tapewise.queries.evaluation_sql import RATES

MAJORITY_BASELINE_METRICS = f"""
WITH dataset AS ({BASIC_DATASET}), votes AS (
  SELECT symbol, (avg(label) > 0.5)::INT AS predicted, count(*) AS train_rows
  FROM dataset WHERE split = 'train' GROUP BY symbol
)
SELECT symbol, predicted AS majority_label, train_rows, count(*) AS test_rows, {RATES}, 0.5::DOUBLE AS roc_auc
FROM (SELECT symbol, label AS actual FROM dataset WHERE split = 'test') JOIN votes USING (symbol)
GROUP BY symbol, predicted, train_rows
"""
