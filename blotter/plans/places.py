"""Where complaints cluster: repeats near an earlier complaint, areas busier than chance explains, and the few busiest places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.aggregate import count_by_scope

NEAR_FEET = 1_000
# Days after a complaint in which a repeat counts as soon, and as later.
SOON, LATER = (1, 14), (15, 28)
SQUARE_FEET = 1_000
# Name of each share of an offense's complaints, and the part of them that it is.
SHARES = {"places_25": 4, "places_50": 2}


def _cell(c: str, side: int) -> Column:
    return F.floor(F.col(c) / side)


def _around(c: str, feet: int) -> Column:
    """The two strips, twice as wide as ``feet``, that hold everything within ``feet`` of coordinate ``c``."""
    own = _cell(c, 2 * feet)
    return F.array(own, own + F.when(F.pmod(c, F.lit(2 * feet)) < feet, -1).otherwise(1))


def near_repeats(typed: DataFrame, feet: int = NEAR_FEET) -> DataFrame:
    """How many complaints are followed by the same offense close by: (ofns_desc, n, n_soon, n_later).

    A complaint within ``feet`` of another counts as close. ``n_soon`` and ``n_later`` count complaints with at least one
    such follower in those days, however many there are. Rows without a date or coordinates take no part.

    Complaints only ask whether a follower exists, so busy spots need no list of pairs. The city is cut
    into cells so small that any two places in one are close. The dates on which a cell saw an offense
    answer most complaints. Only those left over look at single places, in bins of two weeks, and stop at the
    first match. For this the city is cut into squares twice as wide as the distance, so the surroundings of a place lie
    in four of them: its own and those beyond the nearest sides.
    """
    side = int(feet / 2 ** 0.5)
    while 2 * side * side <= feet * feet:  # the largest whole side whose furthest corners are close
        side += 1
    days = F.unix_date("cmplnt_fr_dt").alias("day")
    where = ["ofns_desc", "cx", "cy"]
    spots = (typed.select("ofns_desc", days, F.col("x_coord_cd").cast("long").alias("x"), F.col("y_coord_cd").cast("long").alias("y"))
             .dropna(subset=["day", "x", "y"]).withColumns({"cx": _cell("x", side), "cy": _cell("y", side)})
             .groupBy(*where, "day", "x", "y").agg(F.count("*").alias("n")))
    # A row for each date of a cell, so its window never holds more rows than there are days.
    ahead = Window.partitionBy(*where).orderBy("day")
    own = spots.select(*where, "day").distinct().select(
        *where, "day", *(F.max("day").over(ahead.rangeBetween(*span)).isNotNull().alias(name) for name, span in (("soon", SOON), ("later", LATER))))
    spots = spots.join(own, [*where, "day"])

    width = SOON[1] - SOON[0] + 1
    others = spots.select(F.col("ofns_desc").alias("o"), _cell("x", 2 * feet).alias("ox"), _cell("y", 2 * feet).alias("oy"),
                          F.floor(F.col("day") / width).alias("bin"), F.col("day").alias("other_day"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    key = ["ofns_desc", "x", "y", "day"]

    def followed(name: str, span: tuple[int, int]) -> DataFrame:
        """Spots without a follower in their own cell that have one elsewhere."""
        first, last = (F.floor((F.col("day") + d) / width) for d in span)
        asking = spots.filter(~F.col(name)).select(
            *key, F.explode(F.sequence(first, last)).alias("bin")).select(
            *key, "bin", F.explode(_around("x", feet)).alias("ox")).select(
            *key, "bin", "ox", F.explode(_around("y", feet)).alias("oy")).alias("p")
        q = others.alias("q")
        dx, dy = F.col("p.x") - F.col("q.x2"), F.col("p.y") - F.col("q.y2")
        match = ((F.col("p.ofns_desc") == F.col("q.o")) & (F.col("p.ox") == F.col("q.ox")) & (F.col("p.oy") == F.col("q.oy"))
                 & (F.col("p.bin") == F.col("q.bin")) & (F.col("q.other_day") - F.col("p.day")).between(*span) & (dx * dx + dy * dy <= feet * feet))
        return asking.join(q, match, "left_semi").select(*key).distinct().withColumn(f"{name}_around", F.lit(True))

    for name, span in (("soon", SOON), ("later", LATER)):
        spots = spots.join(followed(name, span), key, "left")
    return spots.groupBy("ofns_desc").agg(F.sum("n").alias("n"), *(
        F.coalesce(F.sum(F.when(F.col(name) | F.coalesce(f"{name}_around", F.lit(False)), F.col("n"))), F.lit(0)).alias(f"n_{name}")
        for name in ("soon", "later")))


def significant_hotspots(typed: DataFrame, side: int = SQUARE_FEET) -> DataFrame:
    """The Getis-Ord Gi* score of every square with complaints: (cell_x, cell_y, n, z).

    ``z`` compares the complaints of a square and its eight neighbours with what an even spread over all squares
    would give, in standard deviations; it is null where the squares don't differ. Rows without both coordinates take no part.

    Complaints are counted per square first. Only squares are compared, each adding its count to its neighbours.
    """
    squares = (typed.select("x_coord_cd", "y_coord_cd").dropna()
               .groupBy(_cell("x_coord_cd", side).cast("int").alias("cell_x"), _cell("y_coord_cd", side).cast("int").alias("cell_y"))
               .agg(F.count("*").alias("n")))
    big = "decimal(38, 0)"  # exact, so equal counts give a deviation of exactly nothing
    count = F.col("n").cast(big)
    total = squares.agg(F.struct(F.count("*").cast(big).alias("squares"), F.sum(count).cast(big).alias("sum"),
                                 F.sum((count * count).cast(big)).cast(big).alias("squared"))).scalar()
    steps = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    spread = squares.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps)).select(
        (F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"), "n")
    around = spread.groupBy("cell_x", "cell_y").agg(F.count("*").cast(big).alias("w"), F.sum("n").cast(big).alias("b"))
    all_squares, w = F.col("total.squares"), F.col("w")
    deviation = (all_squares * F.col("total.squared") - F.col("total.sum") * F.col("total.sum")).cast("double") * (all_squares * w - w * w).cast("double")
    z = (all_squares * F.col("b") - F.col("total.sum") * w).cast("double") / F.sqrt(deviation / (all_squares - 1).cast("double"))
    return squares.join(around, ["cell_x", "cell_y"]).withColumn("total", total).select(
        "cell_x", "cell_y", "n", F.when((all_squares > 1) & (deviation > 0), F.round(z, 4)).alias("z"))


def place_concentration(typed: DataFrame) -> DataFrame:
    """How few places hold a quarter and half of an offense's complaints: (scope, ofns_desc, n, n_places, places_25, places_50).

    A place is an exact pair of coordinates; rows without both take no part. A null ``ofns_desc`` stands for all offenses together.

    Places with equally many complaints are alike, so each group is reduced to how many places have which count. That
    table has few rows even where places number millions, and the busiest are added up in it, not place by place.
    """
    places = count_by_scope(typed.select("boro_nm", "ofns_desc", "latitude", "longitude").dropna(subset=["latitude", "longitude"]),
                            ["ofns_desc", "latitude", "longitude"])
    together = places.groupBy("scope", "latitude", "longitude").agg(F.sum("n").alias("n")).select(
        "scope", F.lit(None).cast("string").alias("ofns_desc"), "latitude", "longitude", "n")
    group = ["scope", "ofns_desc"]
    alike = places.unionByName(together).groupBy(*group, "n").agg(F.count("*").alias("places"))
    busier = Window.partitionBy(*group).orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("n") * F.col("places")
    ranked = alike.select(*group, "n", "places", held.alias("held"), F.sum(held).over(Window.partitionBy(*group)).alias("total"),
                          *(F.coalesce(F.sum(c).over(busier), F.lit(0)).alias(name) for name, c in (("held_before", held), ("places_before", F.col("places")))))

    def needed(part: int) -> Column:
        missing = F.col("total") - F.col("held_before") * part
        reached = (missing > 0) & (missing <= F.col("held") * part)
        return F.max(F.when(reached, F.col("places_before") + F.ceil(missing / (F.col("n") * part))))

    return ranked.groupBy(*group).agg(F.sum("held").alias("n"), F.sum("places").alias("n_places"),
                                      *(needed(part).alias(name) for name, part in SHARES.items()))
