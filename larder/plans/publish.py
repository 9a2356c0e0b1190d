"""Publish tables with business-facing table and column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from larder.entities import ENTITIES, Entity
from larder.plans.lakehouse import Lakehouse
from larder.session import map_concurrently

# Portuguese business name for each silver table.
BUSINESS_TABLE_NAMES = {
    "aisles": "corredores",
    "departments": "departamentos",
    "products": "produtos",
    "orders": "pedidos",
    "order_products": "itens_pedido",
}

# Portuguese business name for each column of the silver tables and the fact table.
BUSINESS_COLUMN_NAMES = {
    "aisle_id": "id_corredor",
    "aisle": "corredor",
    "department_id": "id_departamento",
    "department": "nome_departamento",
    "product_id": "id_produto",
    "product_name": "nome_produto",
    "order_id": "id_pedido",
    "user_id": "id_usuario",
    "eval_set": "tipo_conjunto",
    "order_number": "numero_pedido",
    "order_dow": "dia_semana",
    "order_hour_of_day": "hora_dia",
    "days_since_prior_order": "dias_desde_ultimo_pedido",
    "day_name": "nome_dia_semana",
    "add_to_cart_order": "ordem_add_carrinho",
    "reordered": "flag_recompra",
    "load_date": "dt_carga",
}


def publish_renamed(
    house: Lakehouse,
    name: str,
    df: DataFrame,
    column_names: Mapping[str, str] = BUSINESS_COLUMN_NAMES,
) -> DataFrame:
    """Rename columns and overwrite the published table. Unmapped columns keep their names."""
    renamed_df = df.withColumnsRenamed(dict(column_names))
    return house.store(f"{house.gold_root}/published/{name}", renamed_df)


def publish_silver(
    house: Lakehouse,
    table_names: Mapping[str, str] = BUSINESS_TABLE_NAMES,
    column_names: Mapping[str, str] = BUSINESS_COLUMN_NAMES,
) -> dict[str, DataFrame]:
    """Publish all five silver tables and return the stored results, keyed by published name."""

    def publish_entity(entity: Entity) -> tuple[str, DataFrame]:
        name = table_names.get(entity.name, entity.name)
        df = house.silver(entity).read(merge_schema=True)
        # Aisles and departments only carry batch_id so late-arriving data cannot replace newer rows.
        df = df if "load_date" in df.columns else df.drop("batch_id")
        return name, publish_renamed(house, name, df, column_names)

    return dict(map_concurrently(house.spark, publish_entity, ENTITIES))
