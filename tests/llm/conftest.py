import pytest


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small tables made by a test and give the folder that holds them."""
    def write(**frames):
        for name, frame in frames.items():
            frame.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
