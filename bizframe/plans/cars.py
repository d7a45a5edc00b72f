"""Car-shop job: load the sales export, normalise it into six keyed tables, report.

The export holds one line per sale: ``id, auto ("Brand Model, colour"),
gasoline_consumption, price, date, person_name, phone, discount,
brand_origin``.  Normalisation gives clients, color, country, brand, cars
(models) and invoice.  Dimension ids are dense and assigned in a fixed order
without a single-task window (see ``operators.keys.dense_keys``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.functions.dates import date_lit
from bizframe.functions.numeric import exact_mean, round_half_up
from bizframe.functions.text import first_token, initcap_runs, last_token
from bizframe.operators.keys import dense_keys, new_keys_only
from bizframe.operators.quality import duplicate_keys, fail_if, rule_violations
from bizframe.operators.rows import extract_dimension, lookup_unique
from bizframe.session import run_dir
from bizframe.sources.csv_lines import parse_csv_lines
from bizframe.sources.snapshots import publish_snapshot
from bizframe.sources.tables import read_table

# Declared layout of the sales export, in field order.
SALES_COLUMNS = [
    ("id", "int"), ("auto", "string"), ("gasoline_consumption", "decimal(3,1)"),
    ("price", "decimal(9,2)"), ("date", "date"), ("person_name", "string"), ("phone", "string"),
    ("discount", "smallint"), ("brand_origin", "string"),
]


# --------------------------------------------------------------------------- load

def load_sales(lines: DataFrame) -> DataFrame:
    """Typed sale rows from the export's text lines (line 1 of each file is the header)."""
    data = lines.where(F.col("line_no") != 1)
    return parse_csv_lines(data, SALES_COLUMNS, keep=["line_id"])


def load_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export, store the typed sales table and read it back."""
    path = f"{run_dir(spark, 'car_sales')}/sales"
    load_sales(read_table(spark, data_dir, "car_sales_csv")).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- dimensions

def _with_ids(rows: DataFrame, order: Sequence[str | Column], id_type: str, numbered: bool) -> DataFrame:
    """``rows`` with ``id``: numbers 1..n in ``order``, or the row itself, which serves joins and costs nothing."""
    if numbered:
        return dense_keys(rows, order).withColumn("id", F.col("id").cast(id_type))
    return rows.withColumn("id", F.struct(*rows.columns))


def _client_key(sales: DataFrame) -> DataFrame:
    """Sales rows with the client key; rows with a NULL part are their own client."""
    first = initcap_runs(first_token(F.col("person_name")))
    last = initcap_runs(last_token(F.col("person_name")))
    keyed = sales.select("line_id", "person_name", "phone", first.alias("first_name"),
                         last.alias("last_name"))
    lone = F.col("first_name").isNull() | F.col("last_name").isNull() | F.col("phone").isNull()
    return keyed.withColumn("lone_line", F.when(lone, F.col("line_id")))


def _distinct_clients(sales: DataFrame) -> DataFrame:
    return (_client_key(sales).groupBy("first_name", "last_name", "phone", "lone_line")
            .agg(F.min("person_name").alias("__first_name_seen"), F.min("line_id").alias("__first_line")))


def _clients_with_marker(sales: DataFrame, numbered: bool = True) -> DataFrame:
    keyed = _with_ids(_distinct_clients(sales), ["__first_name_seen", "__first_line"], "int", numbered)
    return keyed.select("id", "first_name", "last_name", "phone", "lone_line")


def clients(sales: DataFrame) -> DataFrame:
    """Client dimension: capitalised first and last name token with phone, ids 1..n
    in order of each client's smallest raw name."""
    return _clients_with_marker(sales).select("id", "first_name", "last_name", "phone")


def colors(sales: DataFrame) -> DataFrame:
    """Colour dimension: lower-cased last token of ``auto``, ids in name order."""
    return extract_dimension(sales, F.lower(last_token(F.col("auto"))), "color", "smallint")


def countries(sales: DataFrame) -> DataFrame:
    """Country dimension: trimmed, upper-cased brand origins, ids in name order."""
    return extract_dimension(sales, F.upper(F.trim(F.col("brand_origin"))), "name", "smallint")


def brands(sales: DataFrame, country: DataFrame, numbered: bool = True) -> DataFrame:
    """Brand dimension: upper-cased first token of ``auto`` with its country id.

    The origin is upper-cased but not trimmed before the lookup, so a padded
    origin finds no country.  A brand mapped to two countries fails the job.
    """
    named = sales.select(F.upper(first_token(F.col("auto"))).alias("name"),
                         F.upper(F.col("brand_origin")).alias("origin")).distinct()
    pairs = (lookup_unique(named, country.select(F.col("name").alias("origin"), "id"), ["origin"], "id", "country")
             .select("name", "country").distinct())
    per_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("__n"), F.max("country").alias("country"))
    checked = per_name.select(
        "name", fail_if(F.col("__n") > 1, "brand has two countries", F.col("country")).alias("country"))
    return _with_ids(checked, ["name"], "smallint", numbered).select("id", "name", "country")


def _model_parts(sales: DataFrame) -> DataFrame:
    token = first_token(F.col("auto"))
    return sales.select(
        "line_id",
        F.trim(F.expr("substring_index(split_part(auto, ',', 1), split_part(auto, ' ', 1), -1)"))
        .alias("model_name"),
        F.upper(token).alias("brand_name"),
        F.col("gasoline_consumption").cast("float").alias("gasoline_consumption"))


def models(sales: DataFrame, brand: DataFrame, numbered: bool = True) -> DataFrame:
    """Model dimension: name after the brand token's last occurrence, before the
    first comma; with brand id and consumption; ids 1..n by brand id."""
    parts = (_model_parts(sales)
             .join(brand.select(F.col("name").alias("brand_name"), F.col("id").alias("brand")),
                   "brand_name", "left")
             .select(F.col("model_name").alias("name"), "brand", "gasoline_consumption").distinct())
    order = [F.col("brand").asc_nulls_last(), "name", "gasoline_consumption"]
    return _with_ids(parts, order, "int", numbered).select("id", "name", "brand", "gasoline_consumption")


def invoice_rows(sales: DataFrame, color: DataFrame, brand: DataFrame, model: DataFrame,
                 client_marked: DataFrame) -> DataFrame:
    """Sales fact without ids of its own: one row per sale with car, colour and client ids.

    Every lookup key is derived once on the sale rows, and each dimension is
    joined once to that single frame.  Dimensions are small next to the
    fact, so adaptive execution broadcasts them and the fact is never
    shuffled for the lookups.  A car, colour or client that cannot be found fails the job.  ``client_marked`` is the
    client table with its internal marker for rows whose key has a NULL part
    (each such row is its own client).
    """
    rows = (_typed_keys(sales)
            .join(brand.select(F.col("name").alias("brand_name"), F.col("id").alias("brand")), "brand_name", "left"))
    m = model.select(F.col("id").alias("car"), F.col("name").alias("m_name"), F.col("brand").alias("m_brand"),
                     F.col("gasoline_consumption").alias("m_gc"))
    rows = rows.join(m, rows.model_name.eqNullSafe(m.m_name) & rows.brand.eqNullSafe(m.m_brand)
                     & rows.gasoline_consumption.eqNullSafe(m.m_gc), "left")
    rows = rows.join(color.select(F.col("color").alias("color_name"), F.col("id").alias("color")),
                     "color_name", "left")
    c = client_marked.select(F.col("id").alias("client"), F.col("first_name").alias("c_f"), F.col("last_name").alias("c_l"),
                      F.col("phone").alias("c_p"), F.col("lone_line").alias("c_lone"))
    rows = rows.join(c, rows.first_name.eqNullSafe(c.c_f) & rows.last_name.eqNullSafe(c.c_l)
                     & rows.phone.eqNullSafe(c.c_p) & rows.lone_line.eqNullSafe(c.c_lone), "left")
    return rows.select(
        "line_id", "price", "discount", "date",
        fail_if(F.col("car").isNull(), "invoice car not found", F.col("car")).alias("car"),
        fail_if(F.col("color").isNull(), "invoice color not found", F.col("color")).alias("color"),
        fail_if(F.col("client").isNull(), "invoice client not found", F.col("client")).alias("client"))


def invoices(sales: DataFrame, client: DataFrame, color: DataFrame, brand: DataFrame, model: DataFrame,
             client_marked: DataFrame | None = None) -> DataFrame:
    """Sales fact with ids 1..n by date; see ``invoice_rows``."""
    marked = client_marked if client_marked is not None else _clients_with_marker(sales)
    keyed = dense_keys(invoice_rows(sales, color, brand, model, marked), ["date", "line_id"])
    return keyed.select(F.col("line_id").alias("source_line_id"), F.col("id").cast("long").alias("id"),
                        F.col("car").cast("int"), F.col("color").cast("smallint"),
                        F.col("client").cast("int"), "price", "discount", "date")


def _typed_keys(sales: DataFrame) -> DataFrame:
    """Sale rows with every lookup key derived in one projection."""
    person = F.col("person_name")
    first, last = initcap_runs(first_token(person)), initcap_runs(last_token(person))
    lone = first.isNull() | last.isNull() | F.col("phone").isNull()
    return sales.select(
        "line_id", "price", "discount", "date", "phone",
        first.alias("first_name"), last.alias("last_name"), F.when(lone, F.col("line_id")).alias("lone_line"),
        F.trim(F.expr("substring_index(split_part(auto, ',', 1), split_part(auto, ' ', 1), -1)")).alias("model_name"),
        F.upper(first_token(F.col("auto"))).alias("brand_name"),
        F.col("gasoline_consumption").cast("float").alias("gasoline_consumption"),
        F.lower(last_token(F.col("auto"))).alias("color_name"))


def normalise(sales: DataFrame) -> dict[str, DataFrame]:
    """All six tables from typed sales rows, keyed by table name."""
    country = countries(sales)
    brand = brands(sales, country)
    marked = _clients_with_marker(sales)
    client = marked.select("id", "first_name", "last_name", "phone")
    color = colors(sales)
    model = models(sales, brand)
    return {"clients": client, "color": color, "country": country, "brand": brand, "cars": model,
            "invoice": invoices(sales, client, color, brand, model, marked)}


def report_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """The tables that reports join, with whole rows as ids.

    Reports return no ids, so nothing needs to be numbered: no table is sorted or
    stored, and Spark skips what a report doesn't read.
    """
    named = sales.select(F.upper(F.trim(F.col("brand_origin"))).alias("name")).dropna().distinct()
    country = _with_ids(named, [], "smallint", numbered=False)
    brand = brands(sales, country, numbered=False)
    model = models(sales, brand, numbered=False)
    client = _clients_with_marker(sales, numbered=False)
    color = _with_ids(sales.select(F.lower(last_token(F.col("auto"))).alias("color")).dropna().distinct(),
                      [], "smallint", numbered=False)
    return {"clients": client, "country": country, "brand": brand, "cars": model,
            "invoice": invoice_rows(sales, color, brand, model, client)}


def _typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sales(read_table(spark, data_dir, "car_sales_csv"))


# Registry runners: each dimension straight from the export.
def clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients(_typed_sales(spark, data_dir))


def colors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors(_typed_sales(spark, data_dir))


def countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries(_typed_sales(spark, data_dir))


def brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _typed_sales(spark, data_dir)
    return brands(sales, countries(sales))


def models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _typed_sales(spark, data_dir)
    return models(sales, brands(sales, countries(sales)))


def _built(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    """The six tables computed from a stored copy of the typed sales."""
    sales = load_sales_job(spark, data_dir)
    return normalise(sales)


def invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir)["invoice"]


# --------------------------------------------------------------------------- build

def key_checks(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Violations of the six tables' primary, unique and foreign keys."""
    checks: dict[str, DataFrame] = {}
    for name in ("clients", "color", "country", "brand", "cars", "invoice"):
        checks[f"{name}.id not null"] = t[name].where(F.col("id").isNull())
        checks[f"{name}.id unique"] = duplicate_keys(t[name], ["id"])
    checks["color.color unique"] = duplicate_keys(t["color"], ["color"])
    checks["country.name unique"] = duplicate_keys(t["country"], ["name"])
    checks["brand.name unique"] = duplicate_keys(t["brand"], ["name"])
    checks["clients key unique"] = duplicate_keys(
        t["clients"].where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                           & F.col("phone").isNotNull()), ["first_name", "last_name", "phone"])
    checks["cars.name not null"] = t["cars"].where(F.col("name").isNull() | F.col("brand").isNull())
    inv = t["invoice"]
    for col, parent in (("car", "cars"), ("color", "color"), ("client", "clients")):
        checks[f"invoice.{col} exists"] = inv.join(
            t[parent].select(F.col("id").alias(col)), col, "left_anti")
    checks["brand.country exists"] = t["brand"].where(F.col("country").isNotNull()).join(
        t["country"].select(F.col("id").alias("country")), "country", "left_anti")
    return checks


def build_car_shop(spark: SparkSession, sales_lines: DataFrame, root: str) -> DataFrame:
    """Load the export, write the six tables as one snapshot under ``root`` and
    publish it only if every key holds.  Returns table_name, row_count."""
    sales_path = f"{root.rstrip('/')}/_staging_sales"
    load_sales(sales_lines).write.mode("errorifexists").parquet(sales_path)
    tables = normalise(spark.read.parquet(sales_path))
    return publish_snapshot(spark, root, tables, key_checks)


def build_car_shop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_car_shop(spark, read_table(spark, data_dir, "car_sales_csv"), run_dir(spark, "car_shop"))


# --------------------------------------------------------------------------- reports

def null_consumption_pct(model: DataFrame, as_share: bool = False) -> DataFrame:
    """The legacy "percentage" figure, kept to its definition: (m / 100) * z in 4-byte
    float, m = distinct model names, z = distinct names lacking consumption.
    It is a product, equal to a percentage only when m is 100.  ``as_share`` gives the
    true percentage 100 * z / m instead, NULL without models."""
    agg = model.agg(F.count_distinct("name").alias("m"),
                    F.count_distinct(F.when(F.col("gasoline_consumption").isNull(), F.col("name"))).alias("z"))
    if as_share:
        share = F.when(F.col("m") > 0, F.lit(100.0) * F.col("z") / F.col("m"))
        return agg.select(share.cast("float").alias("nulls_percentage_gasoline_consumption"))
    per_hundred = (F.col("m").cast("float") / F.lit(100).cast("float")).cast("float")
    return agg.select((per_hundred * F.col("z").cast("float")).cast("float")
                      .alias("nulls_percentage_gasoline_consumption"))


def avg_price_brand_year(model: DataFrame, invoice: DataFrame, brand: DataFrame) -> DataFrame:
    """Mean price per brand and sale year; a never-sold model adds its brand with NULL year.

    Invoices are first reduced to (car, year, price sum, price count) with a
    map-side combine, so the outer join from the model list meets one row per
    car and year instead of the whole fact table.  The exact mean is the sum
    of sums over the sum of counts.
    """
    per_car = (invoice.groupBy("car", F.year("date").alias("year"))
               .agg(F.sum("price").alias("__sum"), F.count("price").alias("__n")))
    joined = (model.select(F.col("id").alias("car"), F.col("brand").alias("brand_id"))
              .join(per_car, "car", "left")
              .join(brand.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name")),
                    "brand_id", "left"))
    mean = F.sum("__sum") / F.sum("__n")
    return (joined.groupBy("brand_name", "year")
            .agg(round_half_up(mean, 2, 9).alias("price_avg")))


def avg_price_month(invoice: DataFrame, year: int) -> DataFrame:
    """Mean price per month of one year; the year is a pushed date range."""
    in_year = invoice.where((F.col("date") >= date_lit(f"{year}-01-01"))
                            & (F.col("date") < date_lit(f"{year + 1}-01-01")))
    return (in_year.groupBy(F.month("date").alias("month"))
            .agg(round_half_up(exact_mean(F.col("price")), 2, 9).alias("price_avg"))
            .select("month", F.lit(year).alias("year"), "price_avg"))


def discount_cost(invoice: DataFrame, model: DataFrame, brand: DataFrame) -> DataFrame:
    """Revenue and money given away in discounts per brand and year.

    ``price`` is what was paid after ``discount`` percent were taken off the list price,
    which is rounded to cents per invoice.  Invoices without a price or with a discount
    that is NULL or outside 0-99 are only counted, as ``skipped``.  Invoices are added
    up per model and year before they meet the brands.
    """
    usable = F.coalesce(F.col("price").isNotNull() & F.col("discount").between(0, 99), F.lit(False))
    paid = F.when(usable, F.col("price"))
    # The factor is worked out for usable rows alone: a discount of 100 would divide by zero.
    rest = F.when(usable, F.lit(100) - F.col("discount")).cast("decimal(3,0)")
    listed = F.round(paid * F.lit(100) / rest, 2)
    per_car = invoice.groupBy("car", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(paid).alias("paid"), F.sum(listed - paid).alias("given"),
        F.count_if(~usable).alias("skipped"))
    brands_of = (model.select(F.col("id").alias("car"), F.col("brand").alias("brand_id"))
                 .join(brand.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name")), "brand_id", "left"))

    def money(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(24,2)")

    return (per_car.join(brands_of, "car", "left").groupBy("brand_name", "year")
            .agg((F.sum("n") - F.sum("skipped")).alias("invoices"), money("paid").alias("revenue"),
                 money("given").alias("discount_cost"), F.sum("skipped").alias("skipped")))


def cars_by_client(invoice: DataFrame, client: DataFrame, model: DataFrame, brand: DataFrame) -> DataFrame:
    """Each person's cars as one 'BRAND model' list ordered by brand, then model.

    Invoices are first counted per (person, brand, model), so what is gathered per
    person is bounded by the model catalogue.  The text itself names a car once per
    purchase and grows with them.
    """
    person = F.concat_ws(" ", F.col("first_name"), F.col("last_name"))
    rows = (invoice.select("client", "car")
            .join(client.select(F.col("id").alias("client"), person.alias("person")), "client")
            .join(model.select(F.col("id").alias("car"), F.col("name").alias("model"),
                               F.col("brand").alias("brand_id")), "car")
            .join(brand.select(F.col("id").alias("brand_id"), F.col("name").alias("brand")), "brand_id"))
    counted = rows.groupBy("person", "brand", "model").agg(F.count(F.lit(1)).alias("n"))
    listed = counted.groupBy("person").agg(
        F.array_sort(F.collect_list(F.struct("brand", "model", "n"))).alias("items"))
    names = F.flatten(F.transform(
        F.col("items"), lambda x: F.array_repeat(F.concat(x["brand"], F.lit(" "), x["model"]), x["n"].cast("int"))))
    return listed.select("person", F.array_join(names, ", ").alias("cars"))


def price_range_origin(invoice: DataFrame, model: DataFrame, brand: DataFrame, country: DataFrame,
                       full_discount: bool = False) -> DataFrame:
    """Highest and lowest pre-discount price per brand country, with the legacy
    formula price * 100 / (100 - discount div 100): integer division leaves any
    discount of 0-99 without effect.  ``full_discount`` undoes the discount as a
    percentage, skipping sales at 100 %.  Brands without a country drop out."""
    rows = (invoice.select("car", "price", "discount")
            .join(model.select(F.col("id").alias("car"), F.col("brand").alias("brand_id")), "car")
            .join(brand.select(F.col("id").alias("brand_id"), F.col("country").alias("country_id")), "brand_id")
            .join(country.select(F.col("id").alias("country_id"), F.col("name").alias("brand_origin")),
                  "country_id"))
    off = F.coalesce("discount", F.lit(0)) if full_discount else F.expr("discount div 100")
    list_price = F.col("price") * F.lit(100) / F.nullif(F.lit(100) - off, F.lit(0))
    return (rows.groupBy("brand_origin")
            .agg(round_half_up(F.max(list_price), 2, 9).alias("price_max"),
                 round_half_up(F.min(list_price), 2, 9).alias("price_min")))


def clients_by_prefix(client: DataFrame, prefix: str = "+1") -> DataFrame:
    """One row: the number of clients whose phone starts with ``prefix``."""
    return client.where(F.col("phone").startswith(prefix)).agg(
        F.count(F.lit(1)).alias("persons_from_usa_count"))


def _report_tables(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    return report_tables(load_sales_job(spark, data_dir))


def null_consumption_pct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts names only, so it reads the model parts of the sales, not the numbered models."""
    return null_consumption_pct(_model_parts(_typed_sales(spark, data_dir)).withColumnRenamed("model_name", "name"))


def avg_price_brand_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _report_tables(spark, data_dir)
    return avg_price_brand_year(t["cars"], t["invoice"], t["brand"])


def discount_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _report_tables(spark, data_dir)
    return discount_cost(t["invoice"], t["cars"], t["brand"])


def avg_price_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale is one invoice, so the date and price of the sales suffice."""
    return avg_price_month(_typed_sales(spark, data_dir), 2022)


def cars_by_client_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _report_tables(spark, data_dir)
    return cars_by_client(t["invoice"], t["clients"], t["cars"], t["brand"])


def price_range_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _report_tables(spark, data_dir)
    return price_range_origin(t["invoice"], t["cars"], t["brand"], t["country"])


def clients_by_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients_by_prefix(_distinct_clients(_typed_sales(spark, data_dir)))


# --------------------------------------------------------------------------- quality & upsert

def sales_violations(sales: DataFrame) -> DataFrame:
    """One row per loaded sale row and broken rule (a rule evaluating to NULL passes)."""
    dup_ids = duplicate_keys(sales.where(F.col("id").isNotNull()), ["id"], "__n").select(
        "id", F.lit(True).alias("__dup"))
    flagged = sales.join(dup_ids, "id", "left")
    rules: dict[str, Column] = {
        "duplicate_id": F.col("__dup"),
        "null_price": F.col("price").isNull(),
        "null_person": F.col("person_name").isNull(),
        "null_phone": F.col("phone").isNull(),
        "bad_discount": ~F.col("discount").between(0, 100),
        "bad_auto": F.col("auto").isNull() | ~F.col("auto").contains(","),
        "long_auto": F.length("auto") > 30,
        "long_person": F.length("person_name") > 150,
        "long_phone": F.length("phone") > 25,
    }
    return rule_violations(flagged, rules, ["line_id", "id"])


def sales_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_violations(_typed_sales(spark, data_dir))


def upsert_clients(current: DataFrame | None, sales_batch: DataFrame) -> DataFrame:
    """Add the clients of a new sales batch to ``current``; existing rows keep their ids.

    New clients get ids after the current maximum, in order of their smallest
    raw name in the batch.  Keys are matched NULL-to-NULL, so loading the same
    batch again adds nothing.
    """
    if current is None:
        return clients(sales_batch)
    keys = ["first_name", "last_name", "phone"]
    incoming = (_client_key(sales_batch).groupBy(*keys, "lone_line")
                .agg(F.min("person_name").alias("__first_name_seen"), F.min("line_id").alias("__first_line")))
    fresh = new_keys_only(current, incoming, keys)
    start = current.agg(F.max("id")).first()[0] or 0
    added = dense_keys(fresh, ["__first_name_seen", "__first_line"], "id", start=int(start))
    return current.select("id", *keys).unionByName(
        added.select(F.col("id").cast("int").alias("id"), *keys))


# --------------------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw export table, written independently of the plans above.

_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
_LINE_PATTERN = "^" + ",".join([_FIELD] * 9) + "$"


def _unq(name: str) -> str:
    f = f"p.f.{name}"
    return (f"CASE WHEN {f} = 'null' THEN NULL WHEN length({f}) >= 2 AND {f} LIKE '\"%\"' "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")


def _initcap(s: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({s}, '[\\pL\\pN]+|[^\\pL\\pN]+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^[\\pL\\pN]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) "
            f"ELSE r END), '')")


CARS_BASE_SQL = f"""
WITH p AS (
  SELECT line_id, regexp_extract(line, '{_LINE_PATTERN}',
         ['id','auto','gc','price','date','person_name','phone','discount','brand_origin']) AS f
  FROM car_sales_csv WHERE line_no <> 1),
sales AS (
  SELECT line_id, CAST({_unq('id')} AS INTEGER) AS id, {_unq('auto')} AS auto,
         CAST({_unq('gc')} AS DECIMAL(3,1)) AS gasoline_consumption,
         CAST({_unq('price')} AS DECIMAL(9,2)) AS price, CAST({_unq('date')} AS DATE) AS date,
         {_unq('person_name')} AS person_name, {_unq('phone')} AS phone,
         CAST({_unq('discount')} AS SMALLINT) AS discount, {_unq('brand_origin')} AS brand_origin
  FROM p),
ck AS (
  SELECT line_id, person_name, phone,
         {_initcap("split_part(person_name, ' ', 1)")} AS first_name,
         {_initcap("string_split(person_name, ' ')[-1]")} AS last_name
  FROM sales),
ckl AS (
  SELECT *, CASE WHEN first_name IS NULL OR last_name IS NULL OR phone IS NULL THEN line_id END AS lone FROM ck),
cg AS (
  SELECT first_name, last_name, phone, lone, min(person_name) AS mn, min(line_id) AS ml
  FROM ckl GROUP BY first_name, last_name, phone, lone),
clients AS (
  SELECT CAST(row_number() OVER (ORDER BY mn NULLS FIRST, ml) AS INTEGER) AS id,
         first_name, last_name, phone, lone FROM cg),
color AS (
  SELECT CAST(row_number() OVER (ORDER BY color) AS SMALLINT) AS id, color FROM (
    SELECT DISTINCT lower(string_split(auto, ' ')[-1]) AS color FROM sales WHERE auto IS NOT NULL)),
country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS SMALLINT) AS id, name FROM (
    SELECT DISTINCT upper(trim(brand_origin)) AS name FROM sales WHERE brand_origin IS NOT NULL)),
brand AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS SMALLINT) AS id, name, country FROM (
    SELECT DISTINCT upper(split_part(s.auto, ' ', 1)) AS name, c.id AS country
    FROM sales s LEFT JOIN country c ON upper(s.brand_origin) = c.name)),
mp AS (
  SELECT s.line_id, trim(list_last(string_split(split_part(s.auto, ',', 1), split_part(s.auto, ' ', 1)))) AS name,
         b.id AS brand, CAST(s.gasoline_consumption AS FLOAT) AS gasoline_consumption
  FROM sales s LEFT JOIN brand b ON upper(split_part(s.auto, ' ', 1)) = b.name),
cars AS (
  SELECT CAST(row_number() OVER (ORDER BY brand NULLS LAST, name NULLS FIRST, gasoline_consumption NULLS FIRST)
              AS INTEGER) AS id, name, brand, gasoline_consumption
  FROM (SELECT DISTINCT name, brand, gasoline_consumption FROM mp)),
inv AS (
  SELECT s.line_id AS source_line_id, m.id AS car, co.id AS color, cl.id AS client, s.price, s.discount, s.date
  FROM sales s
  JOIN mp ON mp.line_id = s.line_id
  JOIN cars m ON m.name IS NOT DISTINCT FROM mp.name AND m.brand IS NOT DISTINCT FROM mp.brand
             AND m.gasoline_consumption IS NOT DISTINCT FROM mp.gasoline_consumption
  JOIN color co ON co.color = lower(string_split(s.auto, ' ')[-1])
  JOIN ckl k ON k.line_id = s.line_id
  JOIN clients cl ON cl.first_name IS NOT DISTINCT FROM k.first_name AND cl.last_name IS NOT DISTINCT FROM k.last_name
               AND cl.phone IS NOT DISTINCT FROM k.phone AND cl.lone IS NOT DISTINCT FROM k.lone),
invoice AS (
  SELECT source_line_id, CAST(row_number() OVER (ORDER BY date NULLS FIRST, source_line_id) AS BIGINT) AS id,
         car, color, client, price, discount, date FROM inv)
"""

LOAD_SQL = CARS_BASE_SQL + "SELECT line_id, id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin FROM sales"
CLIENTS_SQL = CARS_BASE_SQL + "SELECT id, first_name, last_name, phone FROM clients"
COLORS_SQL = CARS_BASE_SQL + "SELECT id, color FROM color"
COUNTRIES_SQL = CARS_BASE_SQL + "SELECT id, name FROM country"
BRANDS_SQL = CARS_BASE_SQL + "SELECT id, name, country FROM brand"
MODELS_SQL = CARS_BASE_SQL + "SELECT id, name, brand, gasoline_consumption FROM cars"
INVOICES_SQL = CARS_BASE_SQL + "SELECT * FROM invoice"
BUILD_SQL = CARS_BASE_SQL + """
SELECT 'clients' AS table_name, count(*) AS row_count FROM clients UNION ALL
SELECT 'color', count(*) FROM color UNION ALL SELECT 'country', count(*) FROM country UNION ALL
SELECT 'brand', count(*) FROM brand UNION ALL SELECT 'cars', count(*) FROM cars UNION ALL
SELECT 'invoice', count(*) FROM invoice
"""
NULL_CONSUMPTION_PCT_SQL = CARS_BASE_SQL + """
SELECT CAST(CAST(count(DISTINCT name) AS FLOAT) / CAST(100 AS FLOAT) AS FLOAT)
       * CAST(count(DISTINCT CASE WHEN gasoline_consumption IS NULL THEN name END) AS FLOAT)
       AS nulls_percentage_gasoline_consumption FROM cars
"""
_ROUND_MEAN = ("CAST(CAST((2 * sum(CAST(i.price * 100 AS HUGEINT)) + count(i.price)) // (2 * count(i.price)) "
               "AS DOUBLE) / 100 AS DECIMAL(9,2))")
AVG_PRICE_BRAND_YEAR_SQL = CARS_BASE_SQL + f"""
SELECT b.name AS brand_name, CAST(year(i.date) AS INTEGER) AS year, {_ROUND_MEAN} AS price_avg
FROM cars m LEFT JOIN invoice i ON i.car = m.id LEFT JOIN brand b ON b.id = m.brand
GROUP BY b.name, year(i.date)
"""
DISCOUNT_COST_SQL = CARS_BASE_SQL + """, priced AS (
  SELECT b.name AS brand_name, CAST(year(i.date) AS INTEGER) AS year, CAST(i.price * 100 AS HUGEINT) AS paid,
         CAST(100 - i.discount AS HUGEINT) AS rest, coalesce(i.price IS NOT NULL AND i.discount BETWEEN 0 AND 99, false) AS ok
  FROM invoice i LEFT JOIN cars m ON i.car = m.id LEFT JOIN brand b ON b.id = m.brand)
SELECT brand_name, year, count(*) FILTER (ok) AS invoices,
       coalesce(sum(paid) FILTER (ok), 0) / 100 AS revenue,
       coalesce(sum((200 * paid + rest) // (2 * rest) - paid) FILTER (ok), 0) / 100 AS discount_cost,
       count(*) FILTER (NOT ok) AS skipped
FROM priced GROUP BY brand_name, year
"""
AVG_PRICE_MONTH_SQL = CARS_BASE_SQL + f"""
SELECT CAST(month(i.date) AS INTEGER) AS month, 2022 AS year, {_ROUND_MEAN} AS price_avg
FROM invoice i WHERE year(i.date) = 2022 GROUP BY month(i.date)
"""
CARS_BY_CLIENT_SQL = CARS_BASE_SQL + """
SELECT concat_ws(' ', c.first_name, c.last_name) AS person,
       string_agg(b.name || ' ' || m.name, ', ' ORDER BY b.name, m.name) AS cars
FROM invoice i JOIN clients c ON c.id = i.client JOIN cars m ON m.id = i.car JOIN brand b ON b.id = m.brand
GROUP BY concat_ws(' ', c.first_name, c.last_name)
"""
PRICE_RANGE_ORIGIN_SQL = CARS_BASE_SQL + """
, lp AS (
  SELECT co.name AS brand_origin, CAST(i.price * 100 AS HUGEINT) AS cents, 100 - i.discount // 100 AS k
  FROM invoice i JOIN cars m ON m.id = i.car JOIN brand b ON b.id = m.brand JOIN country co ON co.id = b.country)
SELECT brand_origin,
       CAST(CAST(max((2 * cents * 100 + k) // (2 * k)) AS DOUBLE) / 100 AS DECIMAL(9,2)) AS price_max,
       CAST(CAST(min((2 * cents * 100 + k) // (2 * k)) AS DOUBLE) / 100 AS DECIMAL(9,2)) AS price_min
FROM lp GROUP BY brand_origin
"""
CLIENTS_BY_PREFIX_SQL = CARS_BASE_SQL + """
SELECT count(*) AS persons_from_usa_count FROM clients WHERE starts_with(phone, '+1')
"""
SALES_VIOLATIONS_SQL = CARS_BASE_SQL + """
, d AS (SELECT id FROM sales WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT line_id, id, 'duplicate_id' AS rule FROM sales WHERE id IN (SELECT id FROM d)
UNION ALL SELECT line_id, id, 'null_price' FROM sales WHERE price IS NULL
UNION ALL SELECT line_id, id, 'null_person' FROM sales WHERE person_name IS NULL
UNION ALL SELECT line_id, id, 'null_phone' FROM sales WHERE phone IS NULL
UNION ALL SELECT line_id, id, 'bad_discount' FROM sales WHERE discount NOT BETWEEN 0 AND 100
UNION ALL SELECT line_id, id, 'bad_auto' FROM sales WHERE auto IS NULL OR NOT contains(auto, ',')
UNION ALL SELECT line_id, id, 'long_auto' FROM sales WHERE length(auto) > 30
UNION ALL SELECT line_id, id, 'long_person' FROM sales WHERE length(person_name) > 150
UNION ALL SELECT line_id, id, 'long_phone' FROM sales WHERE length(phone) > 25
"""
