"""DDL schemas of the input tables."""

SCHEMAS = {
    "gas_revisions": """
        row_id BIGINT, gas_day DATE, pubob_id STRING, value_raw DOUBLE, unit_raw STRING,
        value_mcm DOUBLE, applicable_at TIMESTAMP_NTZ, generated_time TIMESTAMP_NTZ,
        quality_indicator STRING, ingested_at TIMESTAMP, updated_at TIMESTAMP""",
    "gas_catalogue": """
        pubob_id STRING, key_name STRING, category STRING, native_unit STRING,
        description STRING, relevant BOOLEAN, value_type STRING, frequency STRING,
        publication_time STRING, ingested_at TIMESTAMP, updated_at TIMESTAMP""",
    "catalogue_sheet": """
        sheet_row BIGINT, pubob_id STRING, description STRING, category STRING,
        native_unit STRING, frequency STRING, publication_time STRING, relevant BOOLEAN,
        curated_name STRING""",
    "value_type_rules": "rule_no BIGINT, keyword STRING, value_type STRING",
    "gas_responses": """
        response_id BIGINT, pubob_id STRING, date_from DATE, date_to DATE,
        fetched_at TIMESTAMP, http_status INT, error_text STRING, body STRING""",
    "generation_readings": """
        reading_id BIGINT, settlement_date DATE, settlement_period INT, fuel_type STRING,
        generation_mw DOUBLE, start_time TIMESTAMP, publish_time TIMESTAMP,
        fetched_at TIMESTAMP""",
    "generation_responses": """
        response_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING""",
    "archive_files": "file_id BIGINT, file_name STRING, body STRING",
    "balance_models": """
        model_name STRING, component STRING, side STRING, agg_mode STRING, tier INT,
        pubob_id STRING""",
    "site_lists": "list_name STRING, pubob_id STRING, site_label STRING, in_drilldown BOOLEAN",
    "series_links": "pubob_id STRING, link_kind STRING, linked_id STRING",
}
SCHEMAS["backfill_responses"] = SCHEMAS["gas_responses"]
