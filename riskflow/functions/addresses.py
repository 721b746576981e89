"""Naming conventions for object store URIs, model versions, job ids and endpoints."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    endswith,
    format_string,
    greatest,
    left,
    length,
    lit,
    lpad,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    translate,
    trim,
    when,
    xxhash64,
)

from riskflow.functions.scalars import null_if_empty
from riskflow.functions.times import utc_day, format_utc_timestamp

# Object store buckets and model artifact file names.
RAW_BUCKET = "raw-data"
MODEL_BUCKET = "models"
MONITORING_BUCKET = "monitoring-artifacts"
MODEL_FILE = "model.joblib"
PREPROCESSOR_FILE = "preprocessor.joblib"
METRICS_FILE = "metrics.json"
ARTIFACTS = {
    "model": MODEL_FILE,
    "preprocessor": PREPROCESSOR_FILE,
    "metrics": METRICS_FILE,
}

S3_URI_PATTERN = r"(?s)\As3://([^/]+)/(.+)"

# The largest prime that fits in twelve hex digits, and a multiplier that spreads consecutive numbers over that range.
JOB_ID_MODULUS = 2**48 - 59
JOB_ID_STRIDE = 173_961_102_589_771

ColumnOrName = Column | str


def build_s3_uri(bucket: ColumnOrName, key: ColumnOrName) -> Column:
    return concat(lit("s3://"), bucket, lit("/"), key)


def extract_bucket(uri: ColumnOrName) -> Column:
    """Return the bucket of an S3 URI, or null if the URI is malformed."""
    return null_if_empty(regexp_extract(uri, S3_URI_PATTERN, 1))


def extract_object_key(uri: ColumnOrName) -> Column:
    """Return the object key of an S3 URI, or null if the URI is malformed."""
    return null_if_empty(regexp_extract(uri, S3_URI_PATTERN, 2))


def client_key(client_id: ColumnOrName) -> Column:
    """Normalize a client id for use in paths: trim it and replace the remaining spaces with underscores."""
    return translate(trim(coalesce(client_id, lit(""))), " ", "_")


def folder_name(text: ColumnOrName) -> Column:
    """Return a filesystem-safe directory name. Names can collide, so rows also store the original value."""
    sanitized = regexp_replace(text, "[^A-Za-z0-9._-]", "_")
    return when(length(text).between(1, 100), sanitized).otherwise(
        md5(coalesce(text, lit("")))
    )


def build_raw_file_uri(
    client_id: ColumnOrName,
    dataset_version: ColumnOrName,
    received_at: ColumnOrName,
    upload_id: ColumnOrName,
) -> Column:
    template = f"s3://{RAW_BUCKET}/clients/%s/raw/%s/%s/%s.csv"
    day = utc_day(received_at).cast("string")
    return format_string(
        template, client_key(client_id), dataset_version, day, upload_id
    )


def build_model_uri(model_version: ColumnOrName, file_name: str = "") -> Column:
    """Return the URI of a model version's directory, or of a file in it."""
    return concat(
        lit(f"s3://{MODEL_BUCKET}/models/"), model_version, lit(f"/{file_name}")
    )


def build_preprocessor_uri(model_path: ColumnOrName) -> Column:
    """Return the preprocessor URI in a model file's directory, or null if the path is not a model file."""
    model_dir = left(model_path, length(model_path) - len(MODEL_FILE))
    return when(
        endswith(model_path, lit(f"/{MODEL_FILE}")),
        concat(model_dir, lit(PREPROCESSOR_FILE)),
    )


def build_profile_uri(
    dataset_version: ColumnOrName, batch_id: ColumnOrName, created_at: ColumnOrName
) -> Column:
    template = f"s3://{MONITORING_BUCKET}/reference-profiles/%s/batch_%s_%s.json"
    return format_string(
        template, dataset_version, batch_id, format_utc_timestamp(created_at)
    )


def build_drift_result_uri(
    dataset_version: ColumnOrName,
    reference_batch_id: ColumnOrName,
    batch_id: ColumnOrName,
    created_at: ColumnOrName,
) -> Column:
    template = (
        f"s3://{MONITORING_BUCKET}/drift-results/%s/reference_%s/current_%s_%s.json"
    )
    return format_string(
        template,
        dataset_version,
        reference_batch_id,
        batch_id,
        format_utc_timestamp(created_at),
    )


def format_model_version(number: Column) -> Column:
    """Return ``v`` followed by the number, zero-padded to at least three digits."""
    digits = number.cast("string")
    return concat(lit("v"), lpad(digits, greatest(length(digits), lit(3)), "0"))


def parse_version_number(model_version: ColumnOrName) -> Column:
    """Return the number in a model version such as ``v001``, or null for any other format."""
    return regexp_extract(model_version, r"\Av([0-9]{3,})\z", 1).try_cast(
        "decimal(37, 0)"
    )


def generate_job_id(number: Column, *scope: Column) -> Column:
    """Generate a deterministic job id: ``train_`` followed by twelve hex digits.

    Within a scope the mapping is a permutation rather than a hash, so two numbers collide only if they differ by a
    multiple of the modulus.
    """
    scrambled = number.cast("decimal(20, 0)") * JOB_ID_STRIDE + xxhash64(*scope)
    return format_string(
        "train_%012x", pmod(scrambled, lit(JOB_ID_MODULUS)).cast("bigint")
    )


def generate_content_id(*columns: ColumnOrName) -> Column:
    """Hash a row's content into a non-negative id, so writing the row again produces an exact duplicate."""
    return shiftrightunsigned(xxhash64(*columns), 1)


def normalize_endpoint(url_path: ColumnOrName) -> Column:
    """Replace job ids and model versions in a URL path with placeholders."""
    without_job_ids = regexp_replace(url_path, "/jobs/[^/]+", "/jobs/{job_id}")
    return regexp_replace(without_job_ids, "/models/[^/]+", "/models/{model_version}")
