"""Restartable batch jobs that read a data folder and publish tables or models."""
