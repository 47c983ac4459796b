"""What to fetch from the outside services: one profile page per player and
one daily weather response per distinct injury date. Fetching itself is done
by an external client; this job only lists the URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_TEMPLATE = "https://profiles.example.test/{slug}/injuries/player/{player_id}"
WEATHER_TEMPLATE = "https://weather.example.test/daily?date={date}"


def fill(template: str, **values) -> F.Column:
    out = F.lit(template)
    for key, col in values.items():
        out = F.replace(out, F.lit("{" + key + "}"), col)
    return out


def fetch_manifest(
    players: DataFrame,
    injuries: DataFrame,
    page_template: str = PAGE_TEMPLATE,
    weather_template: str = WEATHER_TEMPLATE,
) -> DataFrame:
    slug = F.replace(F.lower("name"), F.lit(" "), F.lit("-"))
    pid = F.col("player_id").cast("string")
    pages = players.select(
        F.lit("player").alias("kind"), pid.alias("item"),
        fill(page_template, slug=slug, player_id=pid).alias("url"),
    )
    day = F.date_format(F.to_date("date_start"), "yyyy-MM-dd")
    dates = (
        injuries.where(F.col("date_start").isNotNull())
        .select(day.alias("item"))
        .distinct()
        .select(F.lit("date").alias("kind"), "item",
                fill(weather_template, date=F.col("item")).alias("url"))
    )
    return pages.unionByName(dates)
