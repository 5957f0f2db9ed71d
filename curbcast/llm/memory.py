"""Release driver JVM memory left over from completed jobs.

A corpus operator runs hundreds of stages and retains little from them. However, their garbage
grows the heap, and the native allocator retains memory freed by the JVM's many threads. Both
count towards a container's memory limit.
"""

from collections.abc import Callable
from contextlib import suppress
from functools import cache, partial

from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def run_garbage_collection(spark: SparkSession) -> None:
    """Run JVM GC to free completed query plans, which also lets Spark clean up their broadcasts."""
    getattr(spark._jvm, "java.lang.System").gc()


def trim_native_heap(spark: SparkSession) -> None:
    """Release freed native memory to the operating system. No-op if the JVM lacks support."""
    with suppress(Py4JJavaError):
        _get_trim_command(spark.sparkContext._gateway)()


@cache
def _get_trim_command(gateway: JavaGateway) -> Callable[[], str]:
    """Return a callable that runs the ``jcmd`` command ``System.trim_native_heap`` via JMX."""
    jvm = gateway.jvm
    arguments = gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the MBean server's class, so look up the method on its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return partial(invoke.invoke, mbean_server, arguments)
