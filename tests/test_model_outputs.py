"""Test that model outputs round-trip through Parquet regardless of the training categories."""

import pytest
from pyspark.sql.functions import lit

from chargeyard.forecast import PREDICTION
from chargeyard.forecast.dataset import IS_TEST
from chargeyard.forecast.model import BoostingParams, ModelStore, fit
from chargeyard.models import SLOT_KEY
from chargeyard.sources.files import Location
from chargeyard.sources.table import Table
from tests.support import assert_same_rows, make_feature_rows


@pytest.fixture(scope="module")
def rows(spark):
    return make_feature_rows(spark, 100).withColumn(IS_TEST, lit(False))


@pytest.fixture(scope="module")
def model(spark, rows, tmp_path_factory):
    """Return a model trained on two station types and four pricing tiers."""
    store = ModelStore(Location(spark, tmp_path_factory.mktemp("models")))
    return store.save(fit(rows, boosting=BoostingParams(trees=2, depth=2)))


def assert_can_be_stored(df, output_dir) -> None:
    df.write.parquet(str(output_dir))
    assert_same_rows(df.sparkSession.read.parquet(str(output_dir)), df)


def test_scored_rows_round_trip_through_parquet(model, rows, tmp_path):
    assert_can_be_stored(
        model.score(rows).select(*SLOT_KEY, PREDICTION), tmp_path / "out"
    )
