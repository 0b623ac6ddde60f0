"""Test field parsing correctness and generated code size. All test data is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import transform

from brackish import schemas
from brackish.functions import records
from brackish.plans.curation import wqp
from brackish.session import session_settings
from brackish.sources.tables import read_table
from tests.helpers import make_df, collect_rows, write_files

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
LONGEST_COMPILED_METHOD = 8000


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_quoted_and_unquoted_records_are_split_consistently(spark, separator):
    rng = random.Random(4)
    texts = [
        None,
        *("".join(rng.choices('",,\t|a é\n\\', k=n % 12)) for n in range(2000)),
    ]
    expected_fields = transform(
        records.split_quoted_fields("record", separator), records.unquote
    )
    input_df = make_df(spark, "record string", zip(texts))
    result_df = input_df.select(records.parse_fields("record", separator))
    assert collect_rows(result_df) == collect_rows(input_df.select(expected_fields))


def test_wide_file_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    table = schemas.WQP_RESULTS
    write_files(tmp_path, {f"{table.name}.csv": ",".join(table.schema) + "\n1,a.csv\n"})
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        wqp.compute_visit_means(read_table(spark, str(tmp_path), table)).explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < LONGEST_COMPILED_METHOD
