"""Archive listings, path helpers and clip planning and cutting."""

import os
import tempfile
from sintonia.operators import archive as arc
from sintonia.sources.archive import list_archive


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def _archive_files(root):
    files = {
        "/2024/01/canal-1/02/a.mp4": b"v" * 10,
        "/2024/01/canal-1/02/b.MP4": b"x",
        "/2024/01/canal-1/02/c.txt": b"x",
        "/2024/01/canal-1/02/d.mp4.part": b"x",
        "/2024/01/canal-1/02/Fragmentos/f.mp4": b"x" * 3,
        "/emisora-uno/202401/05/120000-1.mp3": bytes(range(200)),
        "/top.mp3": b"",
    }
    for rel, data in files.items():
        os.makedirs(os.path.dirname(root + rel), exist_ok=True)
        with open(root + rel, "wb") as f:
            f.write(data)
    return files


def test_children_of_one_directory(spark):
    root = tempfile.mkdtemp(prefix="run-archive-")
    _archive_files(root)
    listing = list_archive(spark, root)
    one = {(r.type, r.name) for r in arc.archive_children(listing, "/2024/01/canal-1/02").collect()}
    assert one == {("file", "a.mp4"), ("directory", "Fragmentos")}
    top = {(r.type, r.name) for r in arc.archive_children(listing, "/").collect()}
    assert top == {("directory", "2024"), ("directory", "emisora-uno"), ("file", "top.mp3")}
