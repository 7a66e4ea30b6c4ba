"""Jobs on small made-up tables, with the expected rows written by hand."""

import datetime as dt
import threading

import pytest

from tessera.operators.models import ROWS_PER_TASK, in_full_tasks, side_by_side
from tessera.plans import countries, delivered, elections, unemployment, wages
from tessera.sources import sql_over_tables
from tests.tables import write

VALUES = "series_id string, year int, period string, value double, footnote_code string"
AREAS = ("area_type_code string, area_code string, area_text string, display_level int, selectable string, "
         "sort_sequence string")
LOOKUPS = "kind string, code string, title string, latitude double, longitude double, state string, county string"
LINES = "source_file string, line_no long, line string"


def area(n):
    return f"CN{n:05d}00000000"


def rate(n, year, month, value):
    return (f"LAU{area(n)}03  ", year, f"M{month:02d}", value, None)


def month(year, number):
    return dt.date(year, number, 1)


def test_sql_leaves_the_callers_names_alone(spark):
    spark.range(3).createOrReplaceTempView("v")
    before = sorted(t.name for t in spark.catalog.listTables())
    nine = spark.range(9)
    got = sql_over_tables(spark, "WITH w AS (SELECT id FROM v) SELECT a.id FROM w a JOIN V b USING (id) ORDER BY id DESC LIMIT 2;",
                          v=nine)
    assert [r.id for r in got.collect()] == [8, 7]
    assert spark.table("v").count() == 3
    with pytest.raises(Exception, match="DIVISION|divide|UNRESOLVED|PARSE"):
        sql_over_tables(spark, "SELECT missing FROM v", v=nine)
    with pytest.raises(Exception, match="PARSE"):
        sql_over_tables(spark, "DROP VIEW v", v=nine)
    assert sorted(t.name for t in spark.catalog.listTables()) == before
    spark.catalog.dropTempView("v")
    with pytest.raises(Exception, match="NOT_FOUND"):
        spark.sql("SELECT * FROM v")


def test_recession_recovery(spark, scratch):
    rows = [rate(1, 2007, 11, 5.0), rate(1, 2007, 12, 6.0), rate(1, 2008, 3, 9.0), rate(1, 2008, 4, 9.0),
            rate(1, 2008, 4, 9.0), rate(1, 2010, 1, 5.0), rate(1, 2010, 2, 4.0), rate(1, 2006, 1, 99.0),
            rate(2, 2007, 11, 5.0), rate(2, 2009, 1, 8.0), rate(2, 2009, 2, None), rate(2, 2009, 13, 1.0),  # never back
            rate(3, 2007, 11, 5.0), rate(3, 2008, 1, 3.0), rate(3, 2008, 2, 2.0),  # never rose
            rate(4, 2008, 1, 3.0), rate(5, 2007, 11, 3.0)]  # without a base, without a later month
    folder = write(spark, scratch, {"la_values": (rows, VALUES)})
    assert sorted(map(tuple, unemployment.recession_recovery(spark, folder).collect())) == [
        (area(1), 5.0, 9.0, month(2008, 3), month(2010, 1), 22), (area(2), 5.0, 8.0, month(2009, 1), None, None),
        (area(3), 5.0, 3.0, month(2008, 1), month(2008, 2), 1)]


def test_rates_up_to_fifty_have_bins(spark, scratch):
    rows = [rate(1, 2009, 1, v) for v in (35.0,)] + [rate(2, 2009, 1, 50.0), rate(3, 2009, 1, 50.1), rate(4, 2009, 2, 0.0)]
    areas = [("F", area(n), f"A{n} County, ST", 0, "T", "1") for n in range(1, 5)]
    folder = write(spark, scratch, {"la_values": (rows, VALUES), "la_areas": (areas, AREAS)})
    got = unemployment.recession_rate_histograms(spark, folder).collect()
    assert len(got) == 12 * 50
    assert {(r.month, r.bin): r["count"] for r in got if r["count"]} == {(1, 35): 1, (1, 49): 1, (2, 0): 1}


def postcode(code, latitude, longitude, state, county):
    return ("postcode", code, "Town", latitude, longitude, state, county)


def test_maps_are_placed_by_postcodes(spark, scratch):
    codes = [postcode("1", 10.0, 20.0, "ST", "One "), postcode("1", 10.0, 20.0, "ST", "One "),
             postcode("2", 14.0, 30.0, " ST", "One"), postcode("3", None, 99.0, "ST", "One"),
             postcode("4", 1.0, None, "ST", "Two"), postcode("5", 1.0, 1.0, "SU", "Onetown"), postcode("6", 1.0, 1.0, None, None)]
    votes = [("1", "ST", "One County", 0.5, 0.4), ("2", "ST", "Two County", 0.5, 0.4), ("3", "SU", "One County", 0.5, 0.4),
             ("4", "ST", "One County", 0.7, 0.2)]
    areas = [("F", area(1), "One County, ST", 0, "T", "1"), ("F", area(2), "Two County, ST", 0, "T", "1")]
    rates = [(f"LAU{area(n)}03", y, "M13", v, None) for n, y, v in [(1, 2005, 6.0), (1, 2006, 6.0), (1, 2010, 20.0), (2, 2005, 6.0)]]
    folder = write(spark, scratch, {
        "lookups": (codes, LOOKUPS), "la_areas": (areas, AREAS), "la_values": (rates, VALUES),
        "county_votes": (votes, "combined_fips string, state_abbr string, county_name string, per_dem double, per_gop double")})
    points = sorted(map(tuple, elections.election_map_points(spark, folder).collect()))
    assert [p[:7] for p in points] == [("1", "ST", "One County", 0.5, 0.4, 12.0, 25.0), ("4", "ST", "One County", 0.7, 0.2, 12.0, 25.0)]
    assert [p[7:] for p in points] == [pytest.approx((127.5, 0, 127.5)), (0, 0, 255)]
    assert sorted(map(tuple, unemployment.county_rate_map(spark, folder).collect())) == [
        (area(1), 2005, "One County, ST", 6.0, 12.0, 25.0, 255.0, 127.5, 0.0),
        (area(1), 2010, "One County, ST", 20.0, 12.0, 25.0, 0.0, 0.0, 255.0)]


def test_industry_concentration(spark, scratch):
    def wage(fips, industry, jobs, level="74", disclosure=None):
        return (fips, industry, level, disclosure, jobs, 0, 0)
    rows = [wage("01001", "11", 30), wage("01001", "11", 30), wage("01001", "22", 40), wage("01003", "22", 100),
            wage("01005", "33", 0), wage("01001", "11", 999, level="75"), wage("01001", "22", 999, disclosure="N"),
            wage("C1234", "11", 999)]
    titles = [("area", "01001", "One", None, None, None, None), ("industry", "22", "Mines", None, None, None, None)]
    folder = write(spark, scratch, {"lookups": (titles, LOOKUPS), "wages": (rows, (
        "area_fips string, industry_code string, agglvl_code string, disclosure_code string, month1_emplvl long, "
        "month2_emplvl long, month3_emplvl long"))})
    assert sorted(map(tuple, wages.industry_concentration(spark, folder).collect())) == [
        ("01001", "11", "One", None, 60, 0.6, pytest.approx(2.0)), ("01001", "22", "One", "Mines", 40, 0.4, pytest.approx(0.4 / 0.7)),
        ("01003", "22", None, "Mines", 100, 1.0, pytest.approx(1 / 0.7)), ("01005", "33", None, None, 0, None, None)]


EDUCATION = ("location_code string, location_name string, year int, age_group string, sex string, metric string, mean double")


def school(code, year, sex, mean, age="25 to 34", metric="Education Per Capita"):
    return (code, f"Land {code}", year, age, sex, metric, mean)


@pytest.fixture()
def countries_folder(spark, scratch):
    education = [school("AAA", 1970, "Females", 5.0), school("AAA", 1970, "Males", 6.0), school("AAA", 2015, "Males", 9.0),
                 school("BBB", 1970, "Males", 4.0), school("BBB", 2015, "Males", 7.0), school("BBB", 1970, "Both", 99.0, "15 to 24"),
                 school("CCC", 1970, "Males", 1.0), school("AAA", 1970, "Males", 500.0, metric="Gini")]
    gdp = [("AAA", "Land A", 10.0, 100.0, 110.0), ("BBB", "Land B", 0.0, None, 100.0), ("ZZZ", "Group", 1.0, 1.0, 999.0)]
    places = [("country", "AAA", "A", 1.0, 2.0, None, None)]
    return write(spark, scratch, {"education": (education, EDUCATION), "lookups": (places, LOOKUPS), "gdp": (
        gdp, "country_code string, country_name string, y1970 double, y1971 double, y2015 double")})


def test_education_gdp_panel(spark, countries_folder):
    assert sorted(map(tuple, countries.education_gdp_panel(spark, countries_folder).collect())) == [
        ("AAA", 1970, 5.0, 6.0, 10.0, 1.0, 2.0, 100.0, 10.0, True), ("AAA", 2015, None, 9.0, 110.0, 1.0, 2.0, 100.0, 10.0, True),
        ("BBB", 1970, None, 4.0, 0.0, None, None, 100.0, None, True), ("BBB", 2015, None, 7.0, 100.0, None, None, 100.0, None, True)]


def test_education_income_report(spark, countries_folder):
    got = sorted(tuple(r)[:4] + tuple(r)[5:] for r in countries.education_income_report(spark, countries_folder).collect())
    assert got == [
        ("highest_education", "15 to 24", "Both", "BBB", 1970, 99.0),
        ("largest_education_increase", "25 to 34", "Males", "AAA", 2015, 3.0),
        ("largest_education_increase", "25 to 34", "Males", "BBB", 2015, 3.0),
        ("largest_gdp", "all", "all", "AAA", 1970, 10.0), ("largest_gdp", "all", "all", "ZZZ", 2015, 999.0),
        ("largest_gdp_increase", "all", "all", "ZZZ", 2015, 998.0),
        ("smallest_gdp", "all", "all", "BBB", 1970, 0.0), ("smallest_gdp", "all", "all", "BBB", 2015, 100.0)]


CITY = ["Made-up weather", "Day,Day of year,Month,Site,Year,Precipitation,Mean,High,Low", "1,1,1,9,1949,1.00,50,60,40",
        "2,x,1,9,1949,,50,111,40", "3,3,1,9,1950,0.5,50,,40", "30,61,2,9,1950,0,50,60,40", "1,2,3", "4,4,1,9,1950,0.2,50,60,n/a",
        "Made-up weather"]


def test_city_weather(spark, scratch):
    lines = [("city_a.csv", i, line) for i, line in enumerate(CITY, 1)] + [("city_b.csv", 1, "x"), ("city_b.csv", 2, CITY[2])]
    folder = write(spark, scratch, {"text_lines": (lines + lines[:4], LINES)})
    got = {(r.section, r.item): r.value for r in delivered.city_weather_summary(spark, folder, f"{scratch}/out").collect()}
    bins = {k: got.pop(k) for k in list(got) if k[0] == "histogram"}
    assert got == {("hottest", "1949-01-02"): 111.0, ("wettest", "1949-01-01"): 1.0, ("wet_share", "all"): pytest.approx(1 / 3),
                   ("month_mean", "1"): 77.0, ("month_median", "1"): 60.0}
    assert len(bins) == 222 and {k[1]: v for k, v in bins.items() if v} == {"1940:60": 1.0, "1940:110": 1.0, "1950:60": 1.0}
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [6, 7, 9]
    points = sorted(map(tuple, delivered.city_weather_points(spark, folder).collect()))
    assert [p[1:5] for p in points] == [(3, 1949 + 1 / 365, 60.0, 5.0), (4, None, 111.0, None), (8, 1950 + 4 / 365, 60.0, 4.2)]
    assert points[0][5:] == pytest.approx((0.0, 68.0, 0.0))


def test_models_are_fitted_side_by_side_in_full_tasks(spark):
    meet = threading.Barrier(3, timeout=30)  # passed only by three jobs that run at once
    assert side_by_side(spark, [lambda i=i: (meet.wait(), i)[1] for i in range(3)]) == [0, 1, 2]
    rows = spark.range(100, numPartitions=8)
    assert in_full_tasks(rows).rdd.getNumPartitions() == 1 and in_full_tasks(rows).count() == 100
    assert in_full_tasks(spark.range(3 * ROWS_PER_TASK, numPartitions=8)).rdd.getNumPartitions() == 3


def test_admissions(spark, scratch):
    def applicant(i):
        cells = ["7"] * 47
        cells[0], cells[1], cells[2], cells[46] = str(i), str(-i * i), " 1e1 " if i % 2 else "n/a", str(i % 5 + 0.5)
        cells[3] = str(i % 5)
        return "\t".join(cells)
    lines = [("admissions_1.tsv", i, applicant(i)) for i in range(200)] + [("admissions_1.tsv", 900, "1\t2")]
    folder = write(spark, scratch, {"text_lines": (lines, LINES)})
    rows = delivered.admissions_report(spark, folder, out=f"{scratch}/out").collect()
    got = {(r.section, r.item): r.value for r in rows}
    assert got["shape", "rows"] == 200 and got["shape", "columns"] == 47 and got["constant", "c4"] == 7
    assert {k[1]: v for k, v in got.items() if k[0] == "class"} == dict.fromkeys("01234", 40)
    strongest = [k[1] for k in got if k[0] == "correlate"]
    assert len(strongest) == 3 and got["correlate", "c3"] == pytest.approx(1.0)
    assert [r.line for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["1\t2"]
    scores = {(r.task, r.classifier): r for r in delivered.admissions_classifier_comparison(spark, folder).collect()}
    assert len(scores) == 12 and len({r.test_rows for r in scores.values()}) == 1
    for (task, name), r in scores.items():
        unsupported = task == "multiclass" and name in ("boosted_trees", "linear_svc")
        assert r.status == ("unsupported" if unsupported else "ok")
        assert (r.area_under_roc is None) == (task == "multiclass") and (r.weighted_f1 is None) == unsupported
    assert min(scores[task, "one_vs_rest"].weighted_f1 for task in ("multiclass", "binary")) > 0.9
