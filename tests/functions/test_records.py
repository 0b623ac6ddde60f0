import csv
import io

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from brackish.functions import records
from tests.helpers import make_df, collect_rows

TABLES = st.lists(
    st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=1, max_size=4), max_size=20
)


def parse_records(spark, body):
    parsed_col = transform(
        records.CSV_RECORDS.split("body"),
        lambda record: transform(records.split_quoted_fields(record), records.unquote),
    )
    return collect_rows(make_df(spark, "body string", [(body,)]).select(parsed_col))[0][
        0
    ]


@settings(max_examples=30, deadline=None, derandomize=True)
@given(TABLES, st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
@example([["", "a"], [""], ['"', '""'], ['x",\n' * 50_000]], csv.QUOTE_MINIMAL)
def test_csv_round_trip(spark, table, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(table)
    assert parse_records(spark, buffer.getvalue()) == table


def test_quote_in_unquoted_field_preserves_record_boundaries(spark):
    assert parse_records(spark, '6" pipe,1\n\r\nnext,2') == [
        ['6" pipe', "1"],
        ["next", "2"],
    ]


def test_parses_first_record_as_header_with_normalised_names(spark):
    bodies = [('\ufeff\r\n"A/b, c",Parameter #,é\r\n1,2',), ("\n",), (None,)]
    header_col = records.parse_header(records.first_csv_record("body"))
    actual = collect_rows(make_df(spark, "body string", bodies).select(header_col))
    assert actual == [(["A_b__c", "Parameter__", "_"],), (None,), (None,)]
