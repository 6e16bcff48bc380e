"""Builders for small test tables. All users, captions and links are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.schema import POST_SCHEMA

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
POST_ARROW_SCHEMA = to_arrow_schema(POST_SCHEMA)
CHANGE_ARROW_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("op", pa.string()),
        ("changed_at", TIMESTAMP_TYPE),
        *POST_ARROW_SCHEMA,
    ]
)
LABEL_ARROW_SCHEMA = pa.schema(
    {"post_id": pa.int64(), "topic": pa.string(), "holdout": pa.bool_()}
)
CENTER_ARROW_SCHEMA = pa.schema(
    {"cluster_no": pa.int32(), "term": pa.string(), "weight": pa.float64()}
)

TOPIC_WORDS = {
    "coast": ["beach", "wave", "sand", "sky", "boat"],
    "meals": ["food", "plate", "rice", "cake", "soup"],
    "": ["cat", "dog", "puppy", "sofa", "sky"],
}
PLACEHOLDER_CAPTION = "No caption yet."
EDGE_CASE_CAPTIONS = [
    None,
    "",
    "   ",
    "\t",
    " \n ",
    "\xa0",
    "123 !!",
    "🔥🔥",
    "Sky and  cloud",
    "food\ndrink",
    "a\n\nb \x0bc\n",
    " Café T-shirt, straße\r\fÉTÉ ",
    "1 person, smiling",
    " ".join(f"#tag{first}{second}" for first in "abcdefgh" for second in "abcde"),
]


def make_timestamp(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days)


def make_posts_df(
    spark: SparkSession, rows: list[tuple], columns: str = "id username desc_image"
) -> DataFrame:
    """Build a posts DataFrame with the given columns populated and the rest null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, POST_ARROW_SCHEMA))


def make_captions_df(spark: SparkSession, captions: list[str | None]) -> DataFrame:
    """Build a single user's posts from the given captions, with sequential ids from 0."""
    return make_posts_df(
        spark, [(post_id, "ann", caption) for post_id, caption in enumerate(captions)]
    )


def make_changes_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a change log from rows of ``(change_id, op, id, username, desc_image)``."""
    records = [
        dict(zip(["change_id", "op", "id", "username", "desc_image"], row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, CHANGE_ARROW_SCHEMA))


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a Parquet file and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build skewed tables with near-identical timestamps and usernames.

    One user accounts for a third of the posts, and one caption for a fifth.
    """
    rng = random.Random(7)

    def make_post(post_id: int, username: str | None, first_day: int = 0) -> dict:
        topic = rng.choice(list(TOPIC_WORDS))
        caption = " ".join(rng.choices(TOPIC_WORDS[topic], k=rng.randint(1, 6)))
        timestamps = [
            None,
            *(
                make_timestamp(first_day + day)
                for day in (0, 0, 30.99, 31, 45, 59.5, 150)
            ),
        ]
        return {
            "id": post_id,
            "username": username,
            "desc_image": rng.choice(
                [*[caption] * 3, PLACEHOLDER_CAPTION, rng.choice(EDGE_CASE_CAPTIONS)]
            ),
            "source_image": f"https://pictures.example/{post_id}",
            "created_at": rng.choice(timestamps),
            "updated_at": rng.choice(timestamps[:5]),
            "lang": rng.choice(["en", "en", "en", "en", "EN", "", None]),
            "full_name": rng.choice(["A Name", "A Name", "A Name", None]),
            "followers": rng.choice([7, 7, 7, 7, 2**40 + post_id % 2, None]),
            "subject": topic,
        }

    usernames = (
        ["hot"] * 160 + [None, "", "ann", "Ann", "ann ", "zoë"] * 38 + ["rare"] * 3
    )
    posts = [make_post(2**33 * (n % 2) + n, name) for n, name in enumerate(usernames)]
    for name, num_captions in {"in": 25, "out": 24, "leaves": 25, "joins": 24}.items():
        posts += [
            {**make_post(len(posts) + n, name), "desc_image": "cake"}
            for n in range(num_captions)
        ]
    for name, caption in {"blank": "  ", "wordless": "42"}.items():
        posts += [
            {**make_post(len(posts) + n, name), "desc_image": caption}
            for n in range(25)
        ]
    posts.append({"id": -1, "subject": None})

    new_posts = [
        make_post(10_000 + n, rng.choice([*usernames, "newcomer"]), 366)
        for n in range(70)
    ]
    new_posts.append(
        {**make_post(posts[0]["id"], "hot", 366), "desc_image": "unheard  words"}
    )
    new_posts += rng.sample(new_posts, 20)

    def get_post_ids(name: str) -> list[int]:
        return [row["id"] for row in posts if row.get("username") == name]

    events = [("delete", {"id": get_post_ids("leaves")[0]})]
    events += [("insert", {**posts[-2], "id": 20_000, "username": "joins"})]
    events += [
        ("delete", {"id": 20_001}),
        ("update", posts[200]),
        ("DELETE", make_post(20_002, "hot")),
    ]
    for post_id in rng.choices(get_post_ids("hot")[:25], k=60):
        op = rng.choice(["insert", "update", "delete"])
        events.append(
            (
                op,
                (
                    {"id": post_id}
                    if op == "delete"
                    else make_post(post_id, rng.choice(usernames))
                ),
            )
        )
    changes = [{**row, "change_id": n, "op": op} for n, (op, row) in enumerate(events)]
    changes += rng.sample(changes, 10)

    labels = [(row["id"], row["subject"], row["id"] % 5 == 0) for row in posts[::2]]
    centers = [(1, "beach", 0.75), (1, "sky", 0.25)]
    centers += [(4, "food", 0.5), (4, "cake", 0.5), (4, "", 0.25)]
    centers += [
        (5, "cat", 0.75),
        (5, "sky", 0.25),
        (5, "rice", -0.5),
        (7, "T-shirt", 1.0),
    ]
    centers += [(9, "sofa", 50.0)]

    for rows in (posts, new_posts, changes):
        rng.shuffle(rows)
    return {
        "posts": pa.Table.from_pylist(posts, POST_ARROW_SCHEMA),
        "new_posts": pa.Table.from_pylist(new_posts, POST_ARROW_SCHEMA),
        "post_changes": pa.Table.from_pylist(changes, CHANGE_ARROW_SCHEMA),
        "post_labels": pa.table(list(zip(*labels)), schema=LABEL_ARROW_SCHEMA),
        "start_centers": pa.table(list(zip(*centers)), schema=CENTER_ARROW_SCHEMA),
    }
