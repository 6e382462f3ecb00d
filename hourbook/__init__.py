"""Reconcile each account's ordered service hours with delivered work using Spark."""
