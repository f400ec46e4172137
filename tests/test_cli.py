from starweave.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description():
    jobs = available_jobs()
    assert "revenue_by_product" in jobs and "warehouse_build" in jobs
    assert all(description for description in jobs.values())


def test_run_writes_the_result(spark, data_dir, scratch):
    main(["run", "segment_sizes", f"{data_dir}/sf0.001", "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["age_band", "sex", "customers"]
