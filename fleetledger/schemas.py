"""Explicit schemas for the fleet tables. Schema inference is never used.

Timestamps are wall-clock times without a time zone. Jobs are keyed by server name and GUID,
history rows by server name and instance ID, and backups by server name and path.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
SHORT = ShortType()
STRING = StringType()
TIME = TimestampNTZType()
# Byte counts and log sequence numbers can both overflow a 64-bit integer.
BYTES = DecimalType(20, 0)
LSN = DecimalType(25, 0)

JOB_KEY = ["server_name", "job_id_guid"]
HISTORY_KEY = ["server_name", "instance_id"]
BACKUP_KEY = ["server_name", "backup_path"]
DATABASE_KEY = ["server_name", "database_name"]

SENT = "has_email_been_sent_to_operator"

# GUIDs are case-insensitive, so readers normalize these columns to lowercase.
GUID_COLUMNS = frozenset(
    {
        "backup_set_guid",
        "binding_id",
        "differential_base_guid",
        "family_guid",
        "first_recovery_fork_id",
        "job_id_guid",
        "log_group_guid",
        "recovery_fork_id",
        "unique_id",
    }
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    inherited = [field for schema in base_schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *field_names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in field_names])


SERVERS = build_schema(
    server_name=STRING, default_data_path=STRING, default_log_path=STRING
)

JOB_CATEGORIES = build_schema(
    server_name=STRING, category_id=LONG, category_name=STRING
)

JOB_SNAPSHOT = build_schema(
    server_name=STRING,
    job_id_guid=STRING,
    job_name=STRING,
    date_created=TIME,
    date_modified=TIME,
    enabled=BOOLEAN,
    category_id=LONG,
)

JOB_SNAPSHOT_ARCHIVE = build_schema(JOB_SNAPSHOT, snapshot_at=TIME)

HISTORY_RECORD = build_schema(
    server_name=STRING,
    instance_id=LONG,
    job_id_guid=STRING,
    step_id=INT,
    step_name=STRING,
    run_status=INT,
    run_date=INT,
    run_time=INT,
    run_duration=INT,
    message=STRING,
    sql_severity=INT,
    sql_message_id=INT,
    retries_attempted=INT,
)

RUN_HISTORY = build_schema(HISTORY_RECORD, collected_at=TIME)

HISTORY_EXPORTS = build_schema(
    export_file=STRING, record_no=LONG, export_format=STRING, raw_record=STRING
)

JOBS = build_schema(
    server_name=STRING,
    job_id_guid=STRING,
    job_id=LONG,
    job_name=STRING,
    job_create_datetime=TIME,
    job_last_modified_datetime=TIME,
    job_category_name=STRING,
    job_alert_send_sms=STRING,
    job_alert_send_email=STRING,
    job_alert_ticket_register=STRING,
    is_enabled=BOOLEAN,
    is_deleted=BOOLEAN,
)

FAILURES = build_schema(
    job_failure_id=LONG,
    server_name=STRING,
    job_id=LONG,
    instance_id=LONG,
    job_start_time=TIME,
    job_failure_time=TIME,
    # Matches the type of step_id in run history; 16-bit values in ledgers are widened on read.
    job_failure_step_number=INT,
    job_failure_step_name=STRING,
    job_failure_message=STRING,
    job_step_failure_message=STRING,
    job_step_severity=INT,
    job_step_message_id=INT,
    retries_attempted=INT,
    has_email_been_sent_to_operator=BOOLEAN,
)

BACKUP_HEADERS = build_schema(
    server_name=STRING,
    backup_path=STRING,
    backup_name=STRING,
    backup_description=STRING,
    backup_type=SHORT,
    expiration_date=TIME,
    compressed=BOOLEAN,
    set_position=SHORT,
    device_type=SHORT,
    user_name=STRING,
    source_server=STRING,
    database_name=STRING,
    database_version=INT,
    database_creation_date=TIME,
    backup_size=BYTES,
    first_lsn=LSN,
    last_lsn=LSN,
    checkpoint_lsn=LSN,
    database_backup_lsn=LSN,
    backup_start_date=TIME,
    backup_finish_date=TIME,
    sort_order=SHORT,
    code_page=SHORT,
    unicode_locale_id=INT,
    unicode_comparison_style=INT,
    compatibility_level=SHORT,
    software_vendor_id=INT,
    software_version_major=INT,
    software_version_minor=INT,
    software_version_build=INT,
    machine_name=STRING,
    flags=INT,
    binding_id=STRING,
    recovery_fork_id=STRING,
    collation_name=STRING,
    family_guid=STRING,
    has_bulk_logged_data=BOOLEAN,
    is_snapshot=BOOLEAN,
    is_read_only=BOOLEAN,
    is_single_user=BOOLEAN,
    has_backup_checksums=BOOLEAN,
    is_damaged=BOOLEAN,
    begins_log_chain=BOOLEAN,
    has_incomplete_metadata=BOOLEAN,
    is_force_offline=BOOLEAN,
    is_copy_only=BOOLEAN,
    first_recovery_fork_id=STRING,
    fork_point_lsn=LSN,
    recovery_model=STRING,
    differential_base_lsn=LSN,
    differential_base_guid=STRING,
    backup_type_description=STRING,
    backup_set_guid=STRING,
    compressed_backup_size=LONG,
    containment=SHORT,
    key_algorithm=STRING,
    encryptor_thumbprint=BINARY,
    encryptor_type=STRING,
)

BACKUP_FILES = build_schema(
    server_name=STRING,
    backup_path=STRING,
    logical_name=STRING,
    physical_name=STRING,
    file_type=STRING,
    file_group_name=STRING,
    size_bytes=BYTES,
    max_size_bytes=BYTES,
    file_id=LONG,
    create_lsn=LSN,
    drop_lsn=LSN,
    unique_id=STRING,
    read_only_lsn=LSN,
    read_write_lsn=LSN,
    backup_size_in_bytes=LONG,
    source_block_size=INT,
    file_group_id=INT,
    log_group_guid=STRING,
    differential_base_lsn=LSN,
    differential_base_guid=STRING,
    is_read_only=BOOLEAN,
    is_present=BOOLEAN,
    tde_thumbprint=BINARY,
    snapshot_url=STRING,
)

TABLES = {
    "servers": SERVERS,
    "job_categories": JOB_CATEGORIES,
    "job_snapshot": JOB_SNAPSHOT,
    "job_snapshot_archive": JOB_SNAPSHOT_ARCHIVE,
    "run_history": RUN_HISTORY,
    "history_exports": HISTORY_EXPORTS,
    "jobs": JOBS,
    "failures": FAILURES,
    "backup_headers": BACKUP_HEADERS,
    "backup_files": BACKUP_FILES,
}
