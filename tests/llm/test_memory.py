import re
from pathlib import Path

from curbcast.llm.tables import materialize_and_clean_up, save

MB = 2**20


def resident_bytes(spark) -> int:
    status = Path(
        f"/proc/{spark._jvm.ProcessHandle.current().pid()}/status"
    ).read_text()
    return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status)[1])


def test_save_releases_freed_native_memory_to_os(spark):
    save(spark.range(3))
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = MB // 10
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    blocks = [allocate(block_size) for _ in range(3000)]
    for block in blocks:
        fill(block, 1, block_size)
    # Fragment the native heap with live blocks so the allocator cannot trim it automatically.
    live_blocks = set(blocks[49::50])
    for block in set(blocks) - live_blocks:
        free(block)
    rss_before = resident_bytes(spark)
    saved_df = save(spark.range(3))
    released_bytes = rss_before - resident_bytes(spark)
    for block in live_blocks:
        free(block)
    assert released_bytes > 150 * MB
    assert saved_df.count() == 3


def test_materialize_and_clean_up_triggers_full_gc(spark):
    strong_refs = spark._jvm.java.util.HashMap()
    strong_refs.put("litter", 1)
    weak_refs = spark._jvm.java.util.WeakHashMap(strong_refs)
    # An object that survives one full GC is not collected until the next.
    spark._jvm.java.lang.System.gc()
    strong_refs.remove("litter")
    result_df = materialize_and_clean_up(spark, lambda: spark.range(3))
    assert not weak_refs.containsKey("litter")
    assert result_df.count() == 3
