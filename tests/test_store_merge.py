"""Two writers that merge into the same version of the incident store both keep their records."""

import datetime as dt
import tempfile

from riskgrid import schemas
from riskgrid.plans.incidents import merge_into_store
from riskgrid.sources.store import SnapshotTable

NOON = dt.datetime(2024, 5, 1, 12)


def records(spark, *ids):
    # Made-up incidents for this test.
    rows = [(i, "DABRI", "theft", 28.61, 77.08, NOON, NOON, NOON, "web", None) for i in ids]
    return spark.createDataFrame(rows, schemas.INCIDENT_LOG)


def test_competing_merges_keep_all_records(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    other = SnapshotTable(spark, root)

    class Interrupted(SnapshotTable):
        """Another writer commits while the first merge of this one is under way."""

        def new_path(self, table):
            if other.commit() is None:
                merge_into_store(other, records(spark, 2, 3))
            return super().new_path(table)

    store = Interrupted(spark, root)
    merge_into_store(store, records(spark, 1, 2))
    assert store.commit().version == 1
    assert sorted(r.incident_id for r in store.read("records").collect()) == [1, 2, 3]
    assert sorted(r.incident_id for r in store.read("current").collect()) == [1, 2, 3]
