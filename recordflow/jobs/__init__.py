"""Runnable jobs: (spark, tables_dir) -> DataFrame, writing what each job must leave behind."""
