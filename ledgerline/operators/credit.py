"""Consumer-credit records: the table rules, loads and portfolio analytics.

A credit record has 13 fields. Every load path (NDJSON lines, staged Parquet
batches, the standing load) reduces a record to the text of each field and
then applies one conversion rule, so that all paths agree on what loads:

* numbers round half away from zero to 2 places and must fit their precision;
* texts must fit their length in characters;
* the timestamp is ISO text with ``T`` or a space, dates are ISO;
* ``customer`` must be a JSON object and is kept as JSON text.

The constrained table also requires every field but ``last_payment_date``.
All of it is column expressions in a single projection: no shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import documents as D
from ledgerline.functions.fences import fence

# (field, Spark type, maximum length in characters) of the credit table.
CREDIT_FIELDS = [
    ("txid", "string", 255),
    ("timestamp", "timestamp_ntz", None),
    ("credit_product", "string", 100),
    ("loan_amount", "decimal(18,2)", None),
    ("interest_rate", "decimal(5,2)", None),
    ("tenor_months", "bigint", None),
    ("payment_status", "string", 50),
    ("days_past_due", "bigint", None),
    ("last_payment_date", "date", None),
    ("monthly_transactions", "bigint", None),
    ("avg_transaction_amount", "decimal(10,2)", None),
    ("common_category", "string", 100),
    ("customer", "object", None),
]
CREDIT_COLUMNS = [f for f, _, _ in CREDIT_FIELDS]
# The one field the constrained table lets be NULL.
NULLABLE_FIELDS = ("last_payment_date",)

# Reasons a record is rejected, in the order they are tested.
NOT_JSON = "not_json"
MISSING_KEY = "missing_key"
NULL_VALUE = "null_value"
BAD_VALUE = "bad_value"

_BLANK = r"^\s*$"

AS_OF = date(2027, 1, 16)

# Days-past-due bands; income and age bands, lower bounds inclusive.
DPD_BANDS = [(0, 0, "0"), (1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90")]
INCOME_BANDS = [(25000, "<25k"), (50000, "25k-50k"), (100000, "50k-100k"), (150000, "100k-150k")]
AGE_BANDS = [(18, "<18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]

CREDIT_DELINQUENCY_SQL = """
SELECT PAYMENT_STATUS AS payment_status,
       CASE WHEN DAYS_PAST_DUE IS NULL OR DAYS_PAST_DUE < 0 THEN NULL
            WHEN DAYS_PAST_DUE = 0 THEN '0' WHEN DAYS_PAST_DUE <= 30 THEN '1-30'
            WHEN DAYS_PAST_DUE <= 60 THEN '31-60' WHEN DAYS_PAST_DUE <= 90 THEN '61-90'
            ELSE '90+' END AS dpd_band,
       count(*) AS loans, sum(LOAN_AMOUNT) AS exposure
FROM credit_transit GROUP BY 1, 2
"""

CREDIT_PORTFOLIO_SQL = """
SELECT CREDIT_PRODUCT AS credit_product, count(*) AS loans,
       sum(LOAN_AMOUNT) AS total_amount, avg(LOAN_AMOUNT) AS mean_amount,
       avg(INTEREST_RATE) AS mean_rate, avg(TENOR_MONTHS) AS mean_tenor,
       avg(CASE WHEN PAYMENT_STATUS IS NULL THEN NULL WHEN PAYMENT_STATUS <> 'On Time' THEN 1.0 ELSE 0.0 END)
         AS share_not_on_time
FROM credit_transit GROUP BY 1
"""

SPENDING_BEHAVIOR_SQL = """
SELECT COMMON_CATEGORY AS common_category, count(*) AS records,
       avg(MONTHLY_TRANSACTIONS) AS mean_frequency,
       avg(AVG_TRANSACTION_AMOUNT) AS mean_ticket,
       avg(MONTHLY_TRANSACTIONS * AVG_TRANSACTION_AMOUNT) AS mean_monthly_spend
FROM credit_transit GROUP BY 1
"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT LOAN_AMOUNT,
         CASE WHEN json_valid(CUSTOMER) AND json_type(CUSTOMER) = 'OBJECT' THEN CUSTOMER END AS cust
  FROM credit_transit
), f AS (
  SELECT LOAN_AMOUNT,
         json_extract_string(cust, '$.employment_status') AS employment_status,
         TRY_CAST(json_extract_string(cust, '$.annual_income') AS DOUBLE) AS income,
         TRY_CAST(json_extract_string(cust, '$.dob') AS DATE) AS dob
  FROM c
), a AS (
  SELECT *, 2027 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 16) THEN 1 ELSE 0 END AS age
  FROM f
)
SELECT employment_status,
       CASE WHEN income IS NULL THEN NULL WHEN income < 25000 THEN '<25k' WHEN income < 50000 THEN '25k-50k'
            WHEN income < 100000 THEN '50k-100k' WHEN income < 150000 THEN '100k-150k' ELSE '150k+' END AS income_band,
       CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS loans, avg(LOAN_AMOUNT) AS mean_amount
FROM a GROUP BY 1, 2, 3
"""

CUSTOMER_REPAYMENT_KPIS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN json_valid(CUSTOMER) AND json_type(CUSTOMER) = 'OBJECT' THEN CUSTOMER END AS cust
  FROM credit_transit
), k AS (
  SELECT lower(regexp_replace(json_extract_string(cust, '$.email'), '^\\s+|\\s+$', '', 'g')) AS email,
         PAYMENT_STATUS, DAYS_PAST_DUE, LOAN_AMOUNT
  FROM c
), g AS (
  SELECT email, count(*) AS loans,
         count(*) FILTER (WHERE PAYMENT_STATUS = 'Default') AS defaults,
         max(DAYS_PAST_DUE) AS worst_dpd,
         coalesce(sum(LOAN_AMOUNT) FILTER (WHERE DAYS_PAST_DUE > 0), 0.0) AS overdue_exposure
  FROM k WHERE email IS NOT NULL AND email <> '' GROUP BY email
)
SELECT row_number() OVER (ORDER BY overdue_exposure DESC, email ASC) AS rank, email, loans, defaults, worst_dpd,
       overdue_exposure
FROM g ORDER BY overdue_exposure DESC, email ASC LIMIT 100
"""


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return line.rlike(_BLANK)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def iso_date(text: Column) -> Column:
    """The date, or NULL unless the text is a whole ISO date: the cast alone reads ``2026`` as one."""
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def iso_time(text: Column) -> Column:
    """The time without zone, or NULL unless the text is a whole ISO date or date and time."""
    return F.when(text.rlike(_ISO_TIME), text).try_cast("timestamp_ntz")


def _convert(text: Column, type_name: str, max_len: int | None) -> Column:
    if type_name == "string":
        return F.when(F.char_length(text) <= max_len, text)
    if type_name == "date":
        return iso_date(text)
    if type_name == "timestamp_ntz":
        return iso_time(text)
    return text.try_cast(type_name)


def convert_fields(texts: dict[str, Column], customer: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """Typed values and per-field 'does not convert' flags.

    ``texts`` maps each scalar field to its text (NULL when absent or null);
    ``customer`` is a VARIANT. A flag is true when a value is present but does
    not convert, fit its precision or fit its length.
    """
    values, bad = {}, {}
    for name, type_name, max_len in CREDIT_FIELDS:
        if name == "customer":
            values[name] = F.when(_is_object(customer), F.to_json(customer))
            bad[name] = customer.isNotNull() & ~F.is_variant_null(customer) & ~_is_object(customer)
        else:
            text = texts[name]
            values[name] = _convert(text, type_name, max_len)
            bad[name] = text.isNotNull() & values[name].isNull()
    return values, bad


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(f, F.lit(False))
    return out


def _named(flags: dict[str, Column]) -> Column:
    """Comma-separated names of the flagged fields."""
    return F.concat_ws(",", *[F.when(f, F.lit(n)) for n, f in flags.items()])


_OBJECT_TEXT = r"^[ \t\r\n]*\{"


def with_record(lines: DataFrame) -> DataFrame:
    """The lines that are not blank, each parsed once into ``_doc``; NULL when a line is not one JSON value.

    A record may repeat a key: its last value counts. The strict parser rejects
    such lines, so they alone are first rewritten without the earlier values.
    """
    parsed = fence(lines.filter(~is_blank(F.col("line"))).withColumn("_doc", D.parse_document(F.col("line"))))
    rewritten = parsed.withColumn("_last", D.last_value_texts(F.when(F.col("_doc").isNull(), F.col("line"))))
    return fence(rewritten.withColumn("_doc", F.coalesce("_doc", D.parse_document(F.col("_last")))).drop("_last"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Judge NDJSON credit lines against the constrained table.

    ``lines`` has ``feed_file``, ``line_no`` and ``line``; blank lines are
    dropped. The result has the 13 typed fields, ``reason`` (NULL when the
    record is accepted) and ``fields`` (the offending fields).

    The work is laid out as successive projections so that every field is
    read from the document once and every check is computed once: the line
    is parsed, then each field's value and text are extracted, then converted,
    then judged.
    """
    required = [n for n in CREDIT_COLUMNS if n not in NULLABLE_FIELDS]
    parsed = with_record(lines.select("feed_file", "line_no", "line"))
    d = F.col("_doc")
    is_record = d.isNotNull() & F.col("line").rlike(_OBJECT_TEXT)
    extracted = parsed.select(
        "feed_file",
        "line_no",
        "line",
        is_record.alias("_is_record"),
        *[F.variant_get(d, f"$.{n}", "variant").alias(f"_v_{n}") for n in CREDIT_COLUMNS],
        *[F.variant_get(d, f"$.{n}", "string").alias(f"_t_{n}") for n in CREDIT_COLUMNS if n != "customer"],
    )
    texts = {n: F.col(f"_t_{n}") for n in CREDIT_COLUMNS if n != "customer"}
    customer = F.col("_v_customer")
    values, bad = convert_fields(texts, customer)
    converted = extracted.select(
        "feed_file",
        "line_no",
        "line",
        "_is_record",
        *[values[n].alias(n) for n in CREDIT_COLUMNS],
        *[F.coalesce(bad[n], F.lit(False)).alias(f"_bad_{n}") for n in CREDIT_COLUMNS],
        *[F.col(f"_v_{n}").isNull().alias(f"_missing_{n}") for n in required],
        *[F.coalesce(F.is_variant_null(F.col(f"_v_{n}")), F.lit(False)).alias(f"_null_{n}") for n in required],
    )
    missing = {n: F.col(f"_missing_{n}") for n in required}
    nulls = {n: F.col(f"_null_{n}") for n in required}
    bads = {n: F.col(f"_bad_{n}") for n in CREDIT_COLUMNS}
    flags = converted.select(
        "*",
        _any(list(missing.values())).alias("_any_missing"),
        _any(list(nulls.values())).alias("_any_null"),
        _any(list(bads.values())).alias("_any_bad"),
    )
    not_record = ~F.col("_is_record")
    reason = (
        F.when(not_record, F.lit(NOT_JSON))
        .when(F.col("_any_missing"), F.lit(MISSING_KEY))
        .when(F.col("_any_null"), F.lit(NULL_VALUE))
        .when(F.col("_any_bad"), F.lit(BAD_VALUE))
    )
    fields = (
        F.when(not_record, F.lit(""))
        .when(F.col("_any_missing"), _named(missing))
        .when(F.col("_any_null"), _named(nulls))
        .otherwise(_named(bads))
    )
    return fence(
        flags.select(
            "feed_file",
            "line_no",
            *CREDIT_COLUMNS,
            reason.alias("reason"),
            fields.alias("fields"),
            "line",
        )
    )


def accepted(judged: DataFrame) -> DataFrame:
    """Accepted records: feed position and the 13 typed fields."""
    return judged.filter(F.col("reason").isNull()).select("feed_file", "line_no", *CREDIT_COLUMNS)


def rejected(judged: DataFrame) -> DataFrame:
    """Rejected records with their reason, offending fields and text."""
    return judged.filter(F.col("reason").isNotNull()).select("feed_file", "line_no", "reason", "fields", "line")


def reject_summary(judged: DataFrame) -> DataFrame:
    """Rejected records per reason."""
    return rejected(judged).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def feed_as_staged_texts(lines: DataFrame) -> DataFrame:
    """Lenient projection of feed lines for staging: every field as text, missing keys NULL.

    Field names are upper case, as the staged batches carry them; the feed
    position travels along. Lines that are not one JSON object are left out
    and counted by :func:`parse_feed_lines`.
    """
    staged = with_record(lines).filter(_is_object(F.col("_doc")))
    d = F.col("_doc")
    cols = []
    for n in CREDIT_COLUMNS:
        v = F.variant_get(d, f"$.{n}", "variant")
        if n == "customer":
            text = F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))
        else:
            text = F.variant_get(d, f"$.{n}", "string")
        cols.append(text.alias(n.upper()))
    return staged.select("feed_file", "line_no", *cols)


def _double_text(c: Column) -> Column:
    """Shortest decimal text of a double, so that 1234.505 rounds to 1234.51."""
    return F.when(c.isNotNull() & ~F.isnan(c), F.format_string("%s", c.cast("string")))


def transit_texts(staged: DataFrame, names: dict[str, str] | None = None, empty_dates: bool = True) -> tuple[dict[str, Column], Column]:
    """Field texts and the customer VARIANT of staged rows whose columns match by exact name.

    ``names`` maps each field to its staged column (upper case by default);
    a field whose column is absent reads as NULL. So does an empty last payment
    date, unless ``empty_dates`` is false.
    """
    names = names or {n: n.upper() for n in CREDIT_COLUMNS}
    present = set(staged.columns)
    dtypes = dict(staged.dtypes)
    texts = {}
    for n in CREDIT_COLUMNS:
        col_name = names[n]
        if col_name not in present:
            texts[n] = F.lit(None).cast("string")
            continue
        c = F.col(f"`{col_name}`")
        if dtypes[col_name] in ("double", "float"):
            text = _double_text(c)
        else:
            text = c.cast("string")
        if n == "last_payment_date" and empty_dates:
            text = F.when(text != "", text)
        texts[n] = text
    customer = D.parse_document(texts.pop("customer"))
    return texts, customer


def judge_transit(
    staged: DataFrame, names: dict[str, str] | None = None, keep: tuple[str, ...] = (), empty_dates: bool = True
) -> DataFrame:
    """Judge staged rows against the constrained table: typed fields, reason and fields.

    A customer text that is not a JSON object counts as NULL.
    """
    texts, customer = transit_texts(staged, names, empty_dates)
    values, bad = convert_fields(texts, customer)
    customer_value = values["customer"]
    bad["customer"] = F.lit(False)
    nulls = {n: values[n].isNull() & ~bad[n] for n in CREDIT_COLUMNS if n not in NULLABLE_FIELDS}
    nulls["customer"] = customer_value.isNull()
    reason = F.when(_any(list(nulls.values())), F.lit(NULL_VALUE)).when(_any(list(bad.values())), F.lit(BAD_VALUE))
    fields = F.when(_any(list(nulls.values())), _named(nulls)).otherwise(_named(bad))
    return fence(
        staged.select(
            *[values[n].alias(n) for n in CREDIT_COLUMNS],
            *keep,
            reason.alias("reason"),
            fields.alias("fields"),
        )
    )


def lenient_transit(staged: DataFrame, names: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows for the all-nullable table: a value that does not convert becomes NULL."""
    texts, customer = transit_texts(staged, names)
    values, _ = convert_fields(texts, customer)
    return staged.select(*[values[n].alias(n) for n in CREDIT_COLUMNS], *keep)


def latest_per_txid(records: DataFrame) -> DataFrame:
    """Last version of each txid by (feed_file, line_no), with its version count.

    ``max(struct(...))`` is a hash aggregate with partial aggregation, so a
    txid replayed many times costs one row per task before the shuffle.
    """
    last = F.max(
        F.struct("feed_file", "line_no", "payment_status", "days_past_due", "loan_amount")
    )
    return (
        records.groupBy("txid")
        .agg(last.alias("_l"), F.count(F.lit(1)).alias("versions"))
        .select(
            "txid",
            F.col("_l.payment_status").alias("payment_status"),
            F.col("_l.days_past_due").alias("days_past_due"),
            F.col("_l.loan_amount").alias("loan_amount"),
            "versions",
        )
    )


def vintage_delinquency(records: DataFrame) -> DataFrame:
    """Loans and the share past due per month of origination and product.

    A loan is a txid. Its last record by (feed_file, line_no) says what it is
    now; its earliest timestamp says when it began. Corrections and replays
    change a loan and never add one.
    """
    last = F.max(F.struct("feed_file", "line_no", "credit_product", "days_past_due"))
    loans = records.groupBy("txid").agg(last.alias("_l"), F.min("timestamp").alias("_began"))
    return (
        loans.groupBy(
            F.trunc(F.to_date("_began"), "month").alias("origination_month"),
            F.col("_l.credit_product").alias("credit_product"),
        )
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(F.col("_l.days_past_due") > 0, F.lit(1))).alias("past_due_loans"),
        )
        .withColumn("past_due_share", F.col("past_due_loans") / F.col("loans"))
    )


def judged_by_load_date(judged: DataFrame, intake: DataFrame) -> DataFrame:
    """(load_date, reason) of every judged line; NULL date for a line whose load was not recorded."""
    loads = intake.groupBy("feed_file", "line_no").agg(F.to_date(F.min("loaded_at")).alias("load_date"))
    return (
        judged.select("feed_file", "line_no", "reason")
        .join(loads, ["feed_file", "line_no"], "left")
        .select("load_date", "reason")
    )


# Analytics over staged records, values as given.


def dpd_band(dpd: Column) -> Column:
    out = F.when(dpd.isNull() | (dpd < 0), F.lit(None))
    for lo, hi, label in DPD_BANDS:
        out = out.when(dpd <= hi, F.lit(label))
    return out.otherwise(F.lit("90+"))


def delinquency(transit: DataFrame) -> DataFrame:
    """Loans and exposure per payment status and days-past-due band."""
    return transit.groupBy(
        F.col("PAYMENT_STATUS").alias("payment_status"), dpd_band(F.col("DAYS_PAST_DUE")).alias("dpd_band")
    ).agg(F.count(F.lit(1)).alias("loans"), F.sum("LOAN_AMOUNT").alias("exposure"))


def portfolio(transit: DataFrame) -> DataFrame:
    """Per product: loans, total and mean amount, mean rate and tenor, share not on time."""
    status = F.col("PAYMENT_STATUS")
    not_on_time = F.when(status.isNotNull(), (status != "On Time").cast("double"))
    return transit.groupBy(F.col("CREDIT_PRODUCT").alias("credit_product")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("LOAN_AMOUNT").alias("total_amount"),
        F.avg("LOAN_AMOUNT").alias("mean_amount"),
        F.avg("INTEREST_RATE").alias("mean_rate"),
        F.avg("TENOR_MONTHS").alias("mean_tenor"),
        F.avg(not_on_time).alias("share_not_on_time"),
    )


def customer_fields(customer_text: Column) -> Column:
    """The customer object as a VARIANT, or NULL when the text is not a JSON object."""
    v = D.parse_document(customer_text)
    return F.when(_is_object(v), v)


def with_customer(transit: DataFrame) -> DataFrame:
    """Add the customer object as ``_customer``, parsed once whatever reads it later."""
    parsed = fence(transit.withColumn("_customer", D.parse_document(F.col("CUSTOMER"))))
    return fence(parsed.withColumn("_customer", F.when(_is_object(F.col("_customer")), F.col("_customer"))))


def income_band(income: Column) -> Column:
    out = F.when(income.isNull(), F.lit(None))
    for hi, label in INCOME_BANDS:
        out = out.when(income < hi, F.lit(label))
    return out.otherwise(F.lit("150k+"))


def whole_years(born: Column, as_of: date) -> Column:
    """Completed years from ``born`` to ``as_of``."""
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(born)) | (
        (F.month(ref) == F.month(born)) & (F.dayofmonth(ref) < F.dayofmonth(born))
    )
    return F.year(ref) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    out = F.when(age.isNull(), F.lit(None))
    for hi, label in AGE_BANDS:
        out = out.when(age < hi, F.lit(label))
    return out.otherwise(F.lit("65+"))


def customer_segments(transit: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Loans and mean amount per employment status, income band and age band."""
    c = F.col("_customer")
    people = fence(
        with_customer(transit).select(
            F.variant_get(c, "$.employment_status", "string").alias("employment_status"),
            F.variant_get(c, "$.annual_income", "string").try_cast("double").alias("income"),
            iso_date(F.variant_get(c, "$.dob", "string")).alias("born"),
            "LOAN_AMOUNT",
        )
    )
    return people.groupBy(
        "employment_status",
        income_band(F.col("income")).alias("income_band"),
        age_band(whole_years(F.col("born"), as_of)).alias("age_band"),
    ).agg(F.count(F.lit(1)).alias("loans"), F.avg("LOAN_AMOUNT").alias("mean_amount"))


def spending_behavior(transit: DataFrame) -> DataFrame:
    """Per category: mean frequency, mean ticket and mean monthly spend."""
    spend = F.col("MONTHLY_TRANSACTIONS") * F.col("AVG_TRANSACTION_AMOUNT")
    return transit.groupBy(F.col("COMMON_CATEGORY").alias("common_category")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("MONTHLY_TRANSACTIONS").alias("mean_frequency"),
        F.avg("AVG_TRANSACTION_AMOUNT").alias("mean_ticket"),
        F.avg(spend).alias("mean_monthly_spend"),
    )


def email_key(email: Column) -> Column:
    """Email with surrounding white space removed, lower-cased; NULL when absent or empty."""
    key = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def repayment_kpis(transit: DataFrame, k: int = 100) -> DataFrame:
    """Per customer: loans, defaults, worst delay and overdue exposure; the top ``k`` for collections.

    Customers are ranked by overdue exposure, ties by email. The aggregation
    reduces each task's rows first, so a customer with a large share of the
    records does not overload one task; only ``k`` rows reach the final sort.
    """
    dpd = F.col("DAYS_PAST_DUE")
    per_customer = (
        with_customer(transit)
        .select(
            email_key(F.variant_get("_customer", "$.email", "string")).alias("email"),
            "PAYMENT_STATUS",
            "DAYS_PAST_DUE",
            "LOAN_AMOUNT",
        )
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(F.col("PAYMENT_STATUS") == "Default", 1)).alias("defaults"),
            F.max(dpd).alias("worst_dpd"),
            F.coalesce(F.sum(F.when(dpd > 0, F.col("LOAN_AMOUNT"))), F.lit(0.0)).alias("overdue_exposure"),
        )
    )
    top = per_customer.orderBy(F.col("overdue_exposure").desc(), F.col("email").asc()).limit(k)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("overdue_exposure").desc(), F.col("email").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "email", "loans", "defaults", "worst_dpd", "overdue_exposure")
