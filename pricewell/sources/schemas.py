"""Explicit schemas of the raw input tables.

Every read names its schema, so a file with a drifted or extra column
fails loudly instead of being inferred, and column pruning reaches the
Parquet scan. Dates are ``date``, load and run times ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "product_master": (
        "product_id string, product_name string, cas_number string, product_family string, "
        "product_category string, product_grade string, molecular_weight double, "
        "density_kg_m3 double, hazard_class string, un_number string, base_unit string, "
        "standard_cost_per_mt double, target_margin_pct double, min_order_quantity_mt double, "
        "lead_time_days bigint, is_active boolean, created_date date"),
    "plant_site": (
        "site_id string, site_name string, site_type string, region string, country string, "
        "city string, latitude double, longitude double, capacity_mt_year double, "
        "utilization_target_pct double, storage_capacity_mt double, is_active boolean"),
    "feedstock_mapping": (
        "mapping_id bigint, product_id string, feedstock_index_code string, "
        "conversion_factor double, cost_weight_pct double, effective_date date"),
    "freight_lane": (
        "cost_id bigint, origin_site_id string, destination_region string, transport_mode string, "
        "cost_per_mt double, transit_days bigint, effective_date date, expiration_date date, "
        "carrier string"),
    "customer_master": (
        "customer_id string, customer_name string, customer_segment string, customer_tier string, "
        "credit_limit double, payment_terms_days bigint, primary_region string, "
        "primary_contact string, annual_volume_mt double, customer_since date, is_active boolean"),
    "contract_term": (
        "term_id bigint, contract_id string, customer_id string, product_id string, "
        "effective_date date, expiration_date date, price_formula string, base_index_code string, "
        "index_adjustment double, fixed_price double, floor_price double, ceiling_price double, "
        "min_volume_mt double, max_volume_mt double, volume_tier_1_mt double, "
        "volume_tier_1_discount double, volume_tier_2_mt double, volume_tier_2_discount double, "
        "payment_terms_days bigint, early_pay_discount_pct double, contract_status string, "
        "contract_type string"),
    "erp_order_line": (
        "order_id string, order_line_id bigint, order_date date, ship_date date, "
        "customer_id string, customer_name string, product_id string, product_name string, "
        "quantity_mt double, unit_price double, total_amount double, currency string, "
        "sales_region string, sales_channel string, customer_segment string, contract_id string, "
        "discount_pct double, rebate_amount double, freight_cost double, ship_from_site string, "
        "ship_to_location string, incoterms string, load_timestamp timestamp_ntz"),
    "production_run": (
        "run_id string, site_id string, product_id string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, planned_quantity_mt double, actual_yield_mt double, "
        "feedstock_consumed_mt double, feedstock_cost double, energy_cost double, "
        "labor_cost double, overhead_cost double, quality_grade string, batch_status string, "
        "carbon_footprint_kg double"),
    "market_price": (
        "record_id bigint, index_name string, index_code string, price_date date, "
        "price_value double, price_currency string, price_unit string, price_type string, "
        "region string, source string, load_timestamp timestamp_ntz"),
    "inventory_snapshot": (
        "inventory_balance_id bigint, snapshot_date date, product_id string, site_id string, "
        "storage_location string, quantity_mt double, quantity_allocated_mt double, "
        "daily_demand_mt double, inventory_age_days bigint, quality_status string"),
    "market_report": (
        "report_id bigint, report_date date, report_type string, report_title string, "
        "report_source string, chemical_name string, region string, report_summary string, "
        "report_content string, file_path string, author string, load_timestamp timestamp_ntz"),
    "plant_cost": (
        "cost_record_id bigint, cost_date date, plant_id string, plant_name string, "
        "product_id string, cost_type string, cost_category string, cost_amount double, "
        "cost_per_mt double, production_volume_mt double, currency string, "
        "allocation_method string, load_timestamp timestamp_ntz"),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Columns each table's declared schema marks not-null, besides its key.
REQUIRED = {
    "product_master": ["product_name"],
    "customer_master": ["customer_name"],
    "plant_site": ["site_name"],
    "feedstock_mapping": ["product_id", "feedstock_index_code"],
    "freight_lane": ["origin_site_id", "destination_region", "cost_per_mt"],
    "contract_term": ["contract_id", "customer_id", "product_id", "effective_date"],
}

TABLES = list(DDL)


def schema(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])


def column_names(name: str) -> list[str]:
    """Column names of a table, read from its DDL text (no session needed)."""
    return [part.strip().split(" ", 1)[0] for part in DDL[name].split(", ")]


def key_column(name: str) -> str:
    """First column of a table, its primary key where it has one."""
    return column_names(name)[0]
