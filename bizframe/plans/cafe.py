"""Restaurant-chain job: normalise daily venue reports and menus, then report.

``cafe_daily_reports`` has one row per venue and day (with repeats, late
corrections and NULL bills); ``cafe_menus`` holds each venue's menu as a JSON
object of category → {dish → price}.  The job builds four tables:
restaurants, managers, restaurant_manager_work_dates and sales, and the
reports rank venues, compare years, inspect menus and run the spatial joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.functions.dates import date_lit
from bizframe.functions.menus import parse_menu, price_int
from bizframe.functions.numeric import exact_mean, round_half_up
from bizframe.functions.text import digits_only
from bizframe.operators.keys import stable_uuid
from bizframe.operators.quality import duplicate_keys, fail_if
from bizframe.operators.relational import ranked_top, with_scalars
from bizframe.operators.spatial import closest_pair, pairs_within, points_in_polygons
from bizframe.session import run_dir, store_dir
from bizframe.sources.snapshots import publish_snapshot, refresh
from bizframe.sources.tables import read_table

VENUE_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")
PIZZA = "Пицца"


# --------------------------------------------------------------------------- dimensions

def restaurants(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Restaurant dimension: venue, point, type and parsed menu; venues without a
    menu drop out.  An unknown type, or a name on two rows, fails the job."""
    venues = reports.select("cafe_name", "longitude", "latitude", "type").distinct()
    menu_text = menus.select("cafe_name", "menu").distinct()
    rows = venues.join(menu_text, "cafe_name")
    per_name = rows.groupBy("cafe_name").agg(
        F.count(F.lit(1)).alias("__n"), F.first("longitude").alias("lon"), F.first("latitude").alias("lat"),
        F.first("type").alias("type"), F.first("menu").alias("menu"))
    checked_type = fail_if(~F.col("type").isin(*VENUE_TYPES), "unknown venue type", F.col("type"))
    return per_name.select(
        stable_uuid("cafe_name", namespace="restaurant").alias("restaurant_uuid"),
        fail_if(F.col("__n") > 1, "venue name on two rows", F.col("cafe_name")).alias("restaurant_name"),
        "lon", "lat",
        checked_type.alias("restaurant_type"), parse_menu(F.col("menu")).alias("restaurant_menu"))


def managers(reports: DataFrame) -> DataFrame:
    """Manager dimension: phone rewritten as +7 and all digits but the first.
    A phone shared by two names fails the job."""
    phone = F.concat(F.lit("+7"), F.substr(digits_only(F.col("manager_phone")), F.lit(2)))
    pairs = reports.select(F.col("manager").alias("manager_name"), phone.alias("manager_phone")).distinct()
    per_phone = pairs.groupBy("manager_phone").agg(F.count(F.lit(1)).alias("__n"),
                                                   F.first("manager_name").alias("manager_name"))

    def checked(value: Column, name: str) -> Column:
        # On every column, so that the check runs whichever of them a report reads.
        return fail_if(F.col("__n") > 1, "manager phone shared by two names", value).alias(name)

    return per_phone.select(checked(stable_uuid("manager_phone", namespace="manager"), "manager_uuid"),
                            checked(F.col("manager_name"), "manager_name"),
                            checked(F.col("manager_phone"), "manager_phone"))


def manager_tenure(reports: DataFrame, restaurant: DataFrame, manager: DataFrame) -> DataFrame:
    """First and last report date per venue and manager; the day difference as text.

    Reports match managers on name, so a name shared by two managers counts
    for each of them.  The dates are aggregated per (venue, manager name)
    first, so the name join sees one row per pair, not one per report.
    """
    spans = (reports.join(restaurant.select(F.col("restaurant_name").alias("cafe_name")), "cafe_name",
                          "left_semi")
             .groupBy("cafe_name", "manager")
             .agg(F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date")))
    joined = spans.join(manager.select(F.col("manager_name").alias("manager"), "manager_phone"), "manager")
    per_pair = joined.groupBy(F.col("cafe_name").alias("restaurant_name"), "manager_phone").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return per_pair.select("restaurant_name", "manager_phone", "start_date", "end_date",
                           F.datediff("end_date", "start_date").cast("string").alias("experience"))


def daily_sales(reports: DataFrame, restaurant: DataFrame) -> DataFrame:
    """One mean bill per venue and day: the report received last wins; among
    reports received together the greatest bill, NULL lowest.

    A max over (received_at, avg_check) structs is a plain hash aggregate with
    map-side combine, so repeats and corrections collapse without a sort.
    """
    known = reports.join(restaurant.select(F.col("restaurant_name").alias("cafe_name")), "cafe_name",
                         "left_semi")
    latest = known.groupBy("report_date", "cafe_name").agg(
        F.max(F.struct("received_at", "avg_check")).alias("__last"))
    return latest.select(F.col("report_date").alias("date"), F.col("cafe_name").alias("restaurant_name"),
                         F.col("__last.avg_check").alias("avg_check"))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cafe_daily_reports"), read_table(spark, data_dir, "cafe_menus")


def restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants(*_tables(spark, data_dir))


def managers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return managers(read_table(spark, data_dir, "cafe_daily_reports"))


def manager_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, menus = _tables(spark, data_dir)
    return manager_tenure(reports, restaurants(reports, menus), managers(reports))


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, menus = _tables(spark, data_dir)
    return daily_sales(reports, restaurants(reports, menus))


# --------------------------------------------------------------------------- build

def build_tables(reports: DataFrame, menus: DataFrame) -> dict:
    """The four normalised tables, keyed by uuid where the schema asks for it.

    The work dates and sales are functions of the written restaurants and
    managers, so the menus are parsed and the dimensions built only once.
    """
    def work_dates(written: dict[str, DataFrame]) -> DataFrame:
        rest, mgr = written["restaurants"], written["managers"]
        tenure = manager_tenure(reports, rest, mgr)
        rid = rest.select("restaurant_uuid", F.col("restaurant_name").alias("__rn"))
        mid = mgr.select("manager_uuid", F.col("manager_phone").alias("__mp"))
        return (tenure.join(rid, tenure.restaurant_name == rid.__rn).join(mid, tenure.manager_phone == mid.__mp)
                .select("restaurant_uuid", "manager_uuid", "start_date", "end_date", "experience"))

    def sales(written: dict[str, DataFrame]) -> DataFrame:
        rest = written["restaurants"]
        daily = daily_sales(reports, rest)
        rid = rest.select("restaurant_uuid", F.col("restaurant_name").alias("__rn"))
        return daily.join(rid, daily.restaurant_name == rid.__rn).select("date", "restaurant_uuid", "avg_check")

    return {"restaurants": restaurants(reports, menus), "managers": managers(reports),
            "restaurant_manager_work_dates": work_dates, "sales": sales}


def cafe_key_checks(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Primary, unique and foreign keys of the four tables."""
    rest, mgr = t["restaurants"], t["managers"]
    return {
        "restaurants.uuid unique": duplicate_keys(rest, ["restaurant_uuid"]),
        "restaurants.name unique": duplicate_keys(rest, ["restaurant_name"]),
        "managers.uuid unique": duplicate_keys(mgr, ["manager_uuid"]),
        "managers.phone unique": duplicate_keys(mgr, ["manager_phone"]),
        "work_dates key unique": duplicate_keys(t["restaurant_manager_work_dates"],
                                                ["restaurant_uuid", "manager_uuid"]),
        "sales key unique": duplicate_keys(t["sales"], ["date", "restaurant_uuid"]),
        "work_dates.restaurant exists": t["restaurant_manager_work_dates"].join(
            rest.select("restaurant_uuid"), "restaurant_uuid", "left_anti"),
        "work_dates.manager exists": t["restaurant_manager_work_dates"].join(
            mgr.select("manager_uuid"), "manager_uuid", "left_anti"),
        "sales.restaurant exists": t["sales"].join(rest.select("restaurant_uuid"), "restaurant_uuid", "left_anti"),
    }


def build_cafe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables as one snapshot, published only if every key holds."""
    return publish_snapshot(spark, run_dir(spark, "cafe"), build_tables(*_tables(spark, data_dir)),
                            cafe_key_checks)


# --------------------------------------------------------------------------- reports

def top_by_type(sales: DataFrame, restaurant: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` venues per type by mean daily bill, ties kept (rank with gaps).

    The ranking runs over one row per venue; a NULL mean ranks first.  The
    bill is rounded only for display, after ranking on the exact mean.
    """
    per_venue = (sales.groupBy("restaurant_name").agg(exact_mean(F.col("avg_check")).alias("__m"))
                 .join(restaurant.select("restaurant_name", F.col("restaurant_type").alias("type")),
                       "restaurant_name"))
    top = ranked_top(per_venue, ["type"], [F.col("__m").desc_nulls_first()], k, ties=True)
    return top.select(F.col("restaurant_name").alias("name"), "type",
                      round_half_up(F.col("__m"), 2, 6).alias("avg_check"))


def yearly_change(sales: DataFrame, restaurant: DataFrame, skip_year: int = 2023) -> DataFrame:
    """Yearly mean bill per venue, the previous present year's mean and the percent change.

    ``skip_year`` is left out with a date range (pushable), the window runs
    per venue over its few yearly rows, and a change of 1000 % or more fails
    the job (it does not fit decimal(5,2)).
    """
    kept = sales.where((F.col("date") < date_lit(f"{skip_year}-01-01"))
                       | (F.col("date") >= date_lit(f"{skip_year + 1}-01-01")))
    yearly = (kept.groupBy(F.year("date").alias("year"), "restaurant_name")
              .agg(round_half_up(exact_mean(F.col("avg_check")), 2, 6).alias("avg_current")))
    prev = F.lag("avg_current").over(Window.partitionBy("restaurant_name").orderBy("year"))
    with_prev = yearly.withColumn("avg_previous", prev)
    change = ((F.col("avg_current") - F.col("avg_previous")) * 100).cast("decimal(12,2)") \
        / F.col("avg_previous").cast("decimal(8,2)")
    return (with_prev.join(restaurant.select("restaurant_name", F.col("restaurant_type").alias("type")),
                           "restaurant_name")
            .select("year", F.col("restaurant_name").alias("name"), "type", "avg_current", "avg_previous",
                    round_half_up(change, 2, 5).alias("diff_to_prev_year")))


def manager_turnover(tenure: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` venues with the most distinct managers, ties by name."""
    return (tenure.groupBy(F.col("restaurant_name").alias("name"))
            .agg(F.count_distinct("manager_phone").alias("count"))
            .orderBy(F.col("count").desc(), F.col("name")).limit(k))


def _pizzerias(restaurant: DataFrame) -> DataFrame:
    return restaurant.where(F.col("restaurant_type") == "pizzeria")


def largest_menu(restaurant: DataFrame, category: str = PIZZA) -> DataFrame:
    """Pizzerias with the most dishes under ``category``, ties kept."""
    sized = (_pizzerias(restaurant)
             .select(F.col("restaurant_name").alias("name"),
                     F.size(F.col("restaurant_menu").getItem(category)).cast("long").alias("count"))
             .where(F.col("count") > 0))
    top = sized.agg(F.max("count").alias("__max"))
    return with_scalars(sized, top).where(F.col("count") == F.col("__max")).select("name", "count")


def priciest_item(restaurant: DataFrame, category: str = PIZZA) -> DataFrame:
    """Exactly one dearest dish of ``category`` per pizzeria; equal prices go to
    the smallest dish name.  Chosen per row from the menu map, no shuffle."""
    dishes = F.map_entries(F.col("restaurant_menu").getItem(category))
    ranked = F.array_min(F.transform(dishes, lambda e: F.struct(
        (-price_int(e["value"])).alias("neg_price"), e["key"].alias("dish"))))
    best = _pizzerias(restaurant).select(F.col("restaurant_name").alias("name"), ranked.alias("__b"))
    return best.where(F.col("__b").isNotNull()).select(
        "name", F.lit(category).alias("type"), F.col("__b.dish").alias("pizza_name"),
        (-F.col("__b.neg_price")).alias("price"))


def menu_items(menus: DataFrame) -> DataFrame:
    """Every menu flattened to (cafe_name, category, dish, price int)."""
    parsed = menus.select("cafe_name", "menu").distinct().select("cafe_name", parse_menu(F.col("menu")).alias("m"))
    cats = parsed.select("cafe_name", F.explode("m").alias("category", "dishes"))
    return cats.select("cafe_name", "category", F.explode("dishes").alias("dish", "p")).select(
        "cafe_name", "category", "dish", price_int(F.col("p")).alias("price"))


def menu_price_changes(versions: DataFrame) -> DataFrame:
    """Every change of a dish's price between the menus of one venue that list it.

    ``versions`` has (cafe_name, valid_from, menu).  Each price is compared with that of
    the latest earlier menu with the dish in the same category, however long it was
    off the menu; a first appearance or a removal is no change.
    """
    parsed = versions.select("cafe_name", "valid_from", "menu").distinct().withColumn("m", parse_menu(F.col("menu")))
    prices = (parsed.select("cafe_name", "valid_from", F.explode("m").alias("category", "dishes"))
              .select("cafe_name", "valid_from", "category", F.explode("dishes").alias("dish", "p"))
              .withColumn("new_price", price_int(F.col("p"))))
    listed = Window.partitionBy("cafe_name", "category", "dish").orderBy("valid_from")
    return (prices.withColumn("old_from", F.lag("valid_from").over(listed)).withColumn("old_price", F.lag("new_price").over(listed))
            .where(F.col("new_price") != F.col("old_price"))
            .select("cafe_name", "category", "dish", "valid_from", "new_price", "old_from", "old_price"))


def menu_price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_price_changes(read_table(spark, data_dir, "cafe_menu_versions"))


def report_duplicate_keys(reports: DataFrame) -> DataFrame:
    """Venue-days reported more than once: rows, and distinct non-NULL bills."""
    return duplicate_keys(reports, ["report_date", "cafe_name"], "rows",
                          {"values": F.count_distinct("avg_check")})


def report_corrections(reports: DataFrame) -> DataFrame:
    """Venue-days whose bill changed after the first report arrived.

    first_check comes from the earliest received report, final_check from
    the latest one (ties resolved as in ``daily_sales``: greatest bill, NULL
    lowest, and the reverse for the first); rows is the number of reports.
    Only days where the two differ (NULL counts as a value) are listed.
    """
    per_day = reports.groupBy("report_date", "cafe_name").agg(
        F.min(F.struct("received_at", F.struct(F.col("avg_check").isNotNull().alias("known"),
                                               (-F.col("avg_check")).alias("neg")))).alias("__first"),
        F.max(F.struct("received_at", "avg_check")).alias("__last"),
        F.count(F.lit(1)).alias("rows"))
    first = -F.col("__first.col2.neg")
    return (per_day.select("report_date", "cafe_name", first.alias("first_check"),
                           F.col("__last.avg_check").alias("final_check"), "rows")
            .where(~F.col("first_check").eqNullSafe(F.col("final_check"))))


REPORT_CORRECTIONS_SQL = """
SELECT * FROM (
  SELECT report_date, cafe_name,
         arg_min({'v': avg_check}, (received_at, avg_check IS NOT NULL, -avg_check)).v AS first_check,
         arg_max({'v': avg_check}, (received_at, coalesce(avg_check, -1e18))).v AS final_check,
         count(*) AS rows
  FROM cafe_daily_reports GROUP BY report_date, cafe_name)
WHERE first_check IS DISTINCT FROM final_check
"""


def report_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_corrections(read_table(spark, data_dir, "cafe_daily_reports"))


def _report_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    reports, menus = _tables(spark, data_dir)
    rest = restaurants(reports, menus)
    return reports, rest, daily_sales(reports, rest)


def top_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rest, sales = _report_inputs(spark, data_dir)
    return top_by_type(sales, rest, 3)


def yearly_change_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the stored table ``yearly_change`` and read it back.

    ``store`` is the folder of published tables that holds it, by default a lasting
    one under the shared folder.
    """
    _, rest, sales = _report_inputs(spark, data_dir)
    return refresh(yearly_change(sales, rest, 2023), store or store_dir(spark, "cafe_reports"), "yearly_change")


def manager_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, rest, _ = _report_inputs(spark, data_dir)
    return manager_turnover(manager_tenure(reports, rest, managers(reports)), 3)


def largest_menu_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_menu(restaurants(*_tables(spark, data_dir)))


def priciest_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return priciest_item(restaurants(*_tables(spark, data_dir)))


def menu_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_items(read_table(spark, data_dir, "cafe_menus"))


def report_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_duplicate_keys(read_table(spark, data_dir, "cafe_daily_reports"))


# --------------------------------------------------------------------------- spatial reports

def _venue_points(restaurant: DataFrame) -> DataFrame:
    return restaurant.select(F.col("restaurant_name").alias("name"), F.col("restaurant_type").alias("type"),
                             "lon", "lat")


def closest_venues(restaurant: DataFrame) -> DataFrame:
    """The single closest pair of same-type venues on the WGS84 ellipsoid."""
    return closest_pair(_venue_points(restaurant), "type", "name").select("name1", "name2", "type", "distance")


def venues_within(restaurant: DataFrame, max_m: float = 300.0) -> DataFrame:
    """All same-type venue pairs at most ``max_m`` metres apart."""
    return pairs_within(_venue_points(restaurant), "type", "name", max_m).select(
        "name1", "name2", "type", "distance")


def venue_districts(restaurant: DataFrame, districts: DataFrame) -> DataFrame:
    """Each venue with the district that strictly contains it (edges are outside)."""
    pts = restaurant.select("restaurant_name", "lon", "lat")
    return points_in_polygons(pts, districts, "district", "geometry").select("restaurant_name", "district")


def district_extremes(restaurant: DataFrame, districts: DataFrame) -> DataFrame:
    """The district with the most venues and the one with the fewest (ties by
    smaller name); districts without venues are absent; one row if the same."""
    counts = (venue_districts(restaurant, districts).groupBy(F.col("district").alias("name"))
              .agg(F.count(F.lit(1)).alias("count")))
    most = counts.orderBy(F.col("count").desc(), F.col("name")).limit(1)
    fewest = counts.orderBy(F.col("count").asc(), F.col("name")).limit(1)
    return most.union(fewest).distinct()


def area_rollup(reports: DataFrame, restaurant: DataFrame, areas: DataFrame) -> DataFrame:
    """Venues and mean daily bill per area; a venue counts in every area that strictly contains it.

    ``areas`` has (area, geometry).  Bills are summed per venue before the venues meet the
    areas, which may overlap, have holes and differ in size.
    """
    bills = daily_sales(reports, restaurant).groupBy("restaurant_name").agg(
        F.sum("avg_check").alias("total"), F.count("avg_check").alias("days"))
    placed = points_in_polygons(restaurant.select("restaurant_name", "lon", "lat"), areas, "area", "geometry")
    mean = F.when(F.sum("days") > 0, F.sum("total") / F.when(F.sum("days") > 0, F.sum("days")))
    return (placed.join(bills, "restaurant_name", "left").groupBy("area")
            .agg(F.count(F.lit(1)).alias("venues"), round_half_up(mean, 2, 6).alias("avg_check")))


def closest_venues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_venues(restaurants(*_tables(spark, data_dir)))


def venues_within_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues_within(restaurants(*_tables(spark, data_dir)), 300.0)


# --------------------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables, written independently of the plans above.

def _uuid_sql(namespace: str, value: str) -> str:
    h = f"md5(concat_ws(chr(1), '{namespace}', coalesce(CAST({value} AS VARCHAR), chr(0))))"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


CAFE_BASE_SQL = f"""
WITH rest AS (
  SELECT DISTINCT cafe_name AS restaurant_name, type AS restaurant_type FROM cafe_daily_reports
  WHERE cafe_name IN (SELECT cafe_name FROM cafe_menus)),
mgr AS (
  SELECT DISTINCT manager AS manager_name, '+7' || substr(regexp_replace(manager_phone, '[^0-9]', '', 'g'), 2) AS manager_phone
  FROM cafe_daily_reports),
tenure AS (
  SELECT r.cafe_name AS restaurant_name, m.manager_phone, min(r.report_date) AS start_date,
         max(r.report_date) AS end_date, CAST(max(r.report_date) - min(r.report_date) AS VARCHAR) AS experience
  FROM cafe_daily_reports r JOIN mgr m ON m.manager_name = r.manager
  WHERE r.cafe_name IN (SELECT restaurant_name FROM rest)
  GROUP BY r.cafe_name, m.manager_phone),
sales AS (
  SELECT report_date AS date, cafe_name AS restaurant_name,
         arg_max({{'v': avg_check}}, (received_at, coalesce(avg_check, -1e18))).v AS avg_check
  FROM cafe_daily_reports WHERE cafe_name IN (SELECT restaurant_name FROM rest)
  GROUP BY report_date, cafe_name)
"""

MANAGERS_SQL = CAFE_BASE_SQL + f"SELECT {_uuid_sql('manager', 'manager_phone')} AS manager_uuid, manager_name, manager_phone FROM mgr"
MANAGER_TENURE_SQL = CAFE_BASE_SQL + "SELECT * FROM tenure"
SALES_SQL = CAFE_BASE_SQL + "SELECT * FROM sales"
_MEAN_CENTS = "sum(CAST(avg_check * 100 AS HUGEINT))"
_ROUNDED_MEAN = (f"CAST(CAST((2 * {_MEAN_CENTS} + count(avg_check)) // (2 * count(avg_check)) AS DOUBLE) / 100 "
                 "AS DECIMAL(6,2))")
TOP_BY_TYPE_SQL = CAFE_BASE_SQL + f"""
, m AS (SELECT s.restaurant_name, r.restaurant_type AS type, {_MEAN_CENTS} AS c, count(avg_check) AS n,
               {_ROUNDED_MEAN} AS avg_check
        FROM sales s JOIN rest r USING (restaurant_name) GROUP BY s.restaurant_name, r.restaurant_type),
rk AS (SELECT *, rank() OVER (PARTITION BY type ORDER BY CAST(c AS DOUBLE) / n DESC NULLS FIRST) AS rnk FROM m)
SELECT restaurant_name AS name, type, avg_check FROM rk WHERE rnk <= 3
"""
YOY_CHANGE_SQL = CAFE_BASE_SQL + f"""
, y AS (SELECT CAST(year(date) AS INTEGER) AS year, restaurant_name, {_ROUNDED_MEAN} AS avg_current
        FROM sales WHERE year(date) <> 2023 GROUP BY year(date), restaurant_name),
p AS (SELECT *, CAST(avg_current * 100 AS HUGEINT) AS a, CAST(avg_previous * 100 AS HUGEINT) AS b FROM (
        SELECT *, lag(avg_current) OVER (PARTITION BY restaurant_name ORDER BY year) AS avg_previous FROM y))
SELECT p.year, p.restaurant_name AS name, r.restaurant_type AS type, p.avg_current, p.avg_previous,
       CAST(CAST(sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) AS DOUBLE) / 100 AS DECIMAL(5,2))
       AS diff_to_prev_year
FROM p JOIN rest r USING (restaurant_name)
"""
MANAGER_TURNOVER_SQL = CAFE_BASE_SQL + """
SELECT restaurant_name AS name, count(DISTINCT manager_phone) AS count FROM tenure
GROUP BY restaurant_name ORDER BY count DESC, name LIMIT 3
"""
REPORT_DUPLICATE_KEYS_SQL = """
SELECT report_date, cafe_name, count(*) AS rows, count(DISTINCT avg_check) AS values
FROM cafe_daily_reports GROUP BY report_date, cafe_name HAVING count(*) > 1
"""
BUILD_SQL = CAFE_BASE_SQL + """
SELECT 'restaurants' AS table_name, count(*) AS row_count FROM rest UNION ALL
SELECT 'managers', count(*) FROM mgr UNION ALL
SELECT 'restaurant_manager_work_dates', count(*) FROM tenure UNION ALL
SELECT 'sales', count(*) FROM sales
"""

# Menu entries with repeated keys resolved to their last value, at both levels.
_MENU_ENTRIES_SQL = """
WITH m AS (SELECT DISTINCT cafe_name, menu FROM cafe_menus),
c AS (SELECT m.cafe_name, j.key AS category, j.value AS dishes, j.id AS pos FROM m, json_each(m.menu) j),
c1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name, category ORDER BY pos DESC) AS rn FROM c)
       WHERE rn = 1),
d AS (SELECT c1.cafe_name, c1.category, j.key AS dish, j.value, j.type, j.id AS pos FROM c1, json_each(c1.dishes) j),
items AS (
  SELECT cafe_name, category, dish,
         CAST(CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE value END AS INTEGER) AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name, category, dish ORDER BY pos DESC) AS rn FROM d)
  WHERE rn = 1),
pizzerias AS (SELECT DISTINCT cafe_name FROM cafe_daily_reports
              WHERE type = 'pizzeria' AND cafe_name IN (SELECT cafe_name FROM cafe_menus)),
pizzas AS (SELECT i.* FROM items i JOIN pizzerias USING (cafe_name) WHERE i.category = 'Пицца')
"""
MENU_ITEMS_SQL = _MENU_ENTRIES_SQL + "SELECT cafe_name, category, dish, price FROM items"
LARGEST_MENU_SQL = _MENU_ENTRIES_SQL + """
, n AS (SELECT cafe_name AS name, count(*) AS count FROM pizzas GROUP BY cafe_name)
SELECT name, count FROM n WHERE count = (SELECT max(count) FROM n)
"""
PRICIEST_ITEM_SQL = _MENU_ENTRIES_SQL + """
SELECT cafe_name AS name, 'Пицца' AS type, arg_min(dish, (-price, dish)) AS pizza_name, max(price) AS price
FROM pizzas GROUP BY cafe_name
"""
MENU_PRICE_CHANGES_SQL = """
WITH c AS (SELECT m.cafe_name, m.valid_from, j.key AS category, j.value AS dishes, j.id AS pos
           FROM (SELECT DISTINCT * FROM cafe_menu_versions) m, json_each(m.menu) j
           QUALIFY row_number() OVER (PARTITION BY cafe_name, valid_from, category ORDER BY pos DESC) = 1),
d AS (SELECT c.cafe_name, c.valid_from, c.category, j.key AS dish, CAST(j.value ->> '$' AS INTEGER) AS price, j.id AS pos
      FROM c, json_each(c.dishes) j
      QUALIFY row_number() OVER (PARTITION BY cafe_name, valid_from, category, dish ORDER BY pos DESC) = 1)
SELECT cafe_name, category, dish, valid_from, price AS new_price, lag(valid_from) OVER w AS old_from, lag(price) OVER w AS old_price
FROM d WINDOW w AS (PARTITION BY cafe_name, category, dish ORDER BY valid_from) QUALIFY new_price <> old_price
"""

# The restaurant dimension with its parsed menu as a nested map (empty categories kept).
RESTAURANTS_SQL = f"""
WITH m AS (SELECT DISTINCT cafe_name, menu FROM cafe_menus),
c AS (SELECT m.cafe_name, j.key AS category, j.value AS dishes, j.id AS pos FROM m, json_each(m.menu) j),
c1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name, category ORDER BY pos DESC) AS rn FROM c)
       WHERE rn = 1),
d AS (SELECT c1.cafe_name, c1.category, j.key AS dish, j.value, j.type, j.id AS pos FROM c1, json_each(c1.dishes) j),
d1 AS (SELECT cafe_name, category, dish,
              CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE value END AS price
       FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name, category, dish ORDER BY pos DESC) AS rn FROM d)
       WHERE rn = 1),
inner_maps AS (SELECT cafe_name, category, map_from_entries(list((dish, price))) AS dishes FROM d1
               GROUP BY cafe_name, category),
cats AS (SELECT c1.cafe_name, c1.category,
                coalesce(i.dishes, CAST(map_from_entries([]) AS MAP(VARCHAR, VARCHAR))) AS dishes
         FROM c1 LEFT JOIN inner_maps i USING (cafe_name, category)),
menus AS (SELECT cafe_name, map_from_entries(list((category, dishes))) AS restaurant_menu FROM cats GROUP BY cafe_name),
v AS (SELECT DISTINCT cafe_name, longitude, latitude, type FROM cafe_daily_reports)
SELECT {_uuid_sql('restaurant', 'v.cafe_name')} AS restaurant_uuid, v.cafe_name AS restaurant_name,
       v.longitude AS lon, v.latitude AS lat, v.type AS restaurant_type, menus.restaurant_menu
FROM v JOIN menus USING (cafe_name)
"""
