"""Tests for the aggregation that keeps overhead low across thousands of training iterations."""

import os
import socket

import numpy as np
from groundstop.runtime import summed


def test_rdd_sum_is_independent_of_aggregation_fan_in(spark):
    rdd = spark.sparkContext.parallelize(range(5), 9)
    assert summed(rdd) == summed(rdd, most_at_once=2) == 10
    assert summed(spark.sparkContext.emptyRDD()) == 0
