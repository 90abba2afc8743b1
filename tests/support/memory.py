"""Measure the peak memory allocated by Python and NumPy during a function call."""

import tracemalloc


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
