"""Set up a temporary lakehouse from a data directory to run jobs against historical data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import ENTITIES, Entity
from larder.operators.combine import union_all
from larder.plans import bronze, gold, silver
from larder.plans.cleaning import clean
from larder.plans.fact import SilverTables
from larder.plans.lakehouse import Lakehouse
from larder.session import map_concurrently, run_concurrently
from larder.sources.archive import UnpackedFile, deliver_files, unpack
from larder.sources.dataset import Dataset
from larder.sources.landing import LandingFolder
from larder.sources.scratch import create_scratch_folder
from larder.sources.tables import Increment

FIRST_LOAD = Increment("history", 0)
SECOND_LOAD = Increment("history", 1)

BronzeTables = Mapping[Entity, DataFrame]


def build_cleaned_view(data: Dataset, entity: Entity) -> DataFrame:
    """Build one silver table as a view of the bronze history."""
    return clean(entity, data.bronze(entity))


def build_silver_view(data: Dataset) -> SilverTables:
    """Build all silver tables as views of the bronze history."""
    return SilverTables.from_bronze(data.bronze_tables())


def last_batch(tables: BronzeTables) -> int | None:
    batch_ids_df = union_all(df.select("batch_id") for df in tables.values())
    return batch_ids_df.agg(F.max("batch_id")).first()[0]


def split_last_delivery(tables: BronzeTables) -> tuple[BronzeTables, BronzeTables]:
    """Split into earlier batches and the latest batch, the highest ``batch_id`` in any table."""
    batch_id = F.col("batch_id")
    last_batch_id = last_batch(tables)
    return (
        {entity: df.filter(batch_id < last_batch_id) for entity, df in tables.items()},
        {entity: df.filter(batch_id == last_batch_id) for entity, df in tables.items()},
    )


def get_archived_files(data: Dataset, entities: Sequence[Entity]) -> list[UnpackedFile]:
    """Unpack the entities' archived files, ready for delivery to a landing folder."""
    entity_names = [entity.name for entity in entities]
    return unpack(
        data.landing_files().filter(F.col("entity").isin(entity_names)),
        data.landing_lines(),
    )


def create_empty_landing(data: Dataset) -> LandingFolder:
    return LandingFolder(data.spark, create_scratch_folder(data.spark, "landing"))


def filled_landing(
    data: Dataset, entities: Sequence[Entity] = ENTITIES
) -> LandingFolder:
    """Create a landing folder with all the entities' archived files, including leftover files."""
    landing = create_empty_landing(data)
    deliver_files(get_archived_files(data, entities), landing)
    return landing


def house_with_bronze(
    data: Dataset, entities: Sequence[Entity] = ENTITIES
) -> Lakehouse:
    lakehouse = Lakehouse.temporary(data.spark)
    map_concurrently(
        data.spark,
        lambda e: bronze.import_history(lakehouse, e, data.bronze(e)),
        entities,
    )
    return lakehouse


def create_lakehouse_and_landing(
    data: Dataset, entities: Sequence[Entity] = ENTITIES
) -> tuple[Lakehouse, LandingFolder]:
    """Create a lakehouse with the bronze history and a landing folder with the archived files."""
    jobs = (
        partial(setup_fn, data, entities)
        for setup_fn in (house_with_bronze, filled_landing)
    )
    return tuple(run_concurrently(data.spark, *jobs))


def create_lakehouse_with_silver(
    data: Dataset, entities: Sequence[Entity] = ENTITIES
) -> Lakehouse:
    lakehouse = Lakehouse.temporary(data.spark)
    tables = {entity: data.bronze(entity) for entity in entities}
    silver.load(lakehouse, tables, FIRST_LOAD, keep_rejects=False)
    return lakehouse


def create_lakehouse_with_fact(data: Dataset) -> Lakehouse:
    lakehouse = create_lakehouse_with_silver(data)
    gold.write_fact(lakehouse)
    return lakehouse


def create_lakehouse_with_gold(data: Dataset) -> Lakehouse:
    """Create a lakehouse with the history loaded into every layer, including quarantine."""
    lakehouse = house_with_bronze(data)
    map_concurrently(data.spark, partial(silver.promote, lakehouse), ENTITIES)
    gold.rebuild(lakehouse)
    return lakehouse
