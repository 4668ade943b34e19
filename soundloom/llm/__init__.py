"""Operators that prepare a text corpus for training a language model.

They share these conventions:

- Input column names are passed as arguments. Other columns pass through, except that an output
  column overwrites any existing column with the same name.
- Null text is treated as an empty string, and an empty input table produces an empty result.
- Documents are processed whole. A single document must fit in a task's memory; nothing larger has to.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
- Potentially skewed keys are first reduced by a partial aggregation. The result is materialized and
  joined back, which lets adaptive query execution (AQE) split a hot key across many tasks.

Nothing else in the library depends on this package.
"""
