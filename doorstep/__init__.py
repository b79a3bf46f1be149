"""Cleaning, statistics, modelling and routing for last-mile delivery records on Apache Spark."""
