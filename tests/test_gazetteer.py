import pytest

from ledgervane.errors import BadInputError, MissingInputError
from ledgervane.plans.loads.gazetteer import load_zip_areas, store_gazetteer
from ledgervane.plans.loads.staging import GAZETTEER_PATH
from tests import plain_readers as plain
from tests.support import assert_same_rows, make_df, make_file_row


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_area_view_has_every_record(spark, data_dir):
    load_zip_areas(spark, data_dir)
    assert_same_rows(spark.sql("SELECT * FROM zip_areas"), plain.zip_areas(data_dir))


# The malformed records are synthetic.
@pytest.mark.parametrize(
    "record, cause",
    [
        ("00502\tvast", "bad_value in aland"),
        ("00502", "too_few"),
        ("00502\t1\t2", "too_many"),
    ],
)
def test_malformed_record_fails_load_and_preserves_existing_table(
    spark, warehouse, record, cause
):
    valid_tsv = "GEOID\tALAND\n00501\t1\n"
    store_gazetteer(
        make_df(spark, "gazetteer_files", [make_file_row(GAZETTEER_PATH, valid_tsv)]),
        warehouse,
    )
    with pytest.raises(BadInputError, match=f"number 2: {cause}"):
        store_gazetteer(
            make_df(
                spark,
                "gazetteer_files",
                [make_file_row(GAZETTEER_PATH, valid_tsv + record)],
            ),
            warehouse,
        )
    assert_same_rows(
        warehouse.table("gazetteer").read().select("geoid", "aland"), [("00501", 1)]
    )


def test_missing_file_raises_and_writes_no_tables(spark, empty_dir, warehouse):
    with pytest.raises(MissingInputError, match="has not landed"):
        load_zip_areas(spark, empty_dir, warehouse.path)
    assert warehouse.table_names() == []
