"""Schedulable batch jobs that wrap plans with validation, rejected-row handling and output writes."""
