"""Employee salaries: a mean aggregate registered for SQL, with mergeable partial states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.udfs import register_mean
from clickflow.plans.scores import integer_member, parsed_objects, string_member
from clickflow.sources.tables import read_table

# Mean salary over all employees: native (sum, count) states per input
# partition, merged by the registered ``mean_merge`` aggregate.
MEAN_SALARY_SQL = """
SELECT mean_merge(s, n) AS mean_salary
FROM (
  SELECT spark_partition_id() AS p, sum(CAST(salary AS DECIMAL(38,0))) AS s, count(salary) AS n
  FROM employees GROUP BY spark_partition_id()
)
"""

# Per department: employee and salaried counts from the same partial states,
# and the mean merged by ``mean_merge``.  A null department is its own group.
MEAN_SALARY_BY_DEPT_SQL = """
WITH parts AS (
  SELECT dept, spark_partition_id() AS p, count(*) AS rows,
         sum(CAST(salary AS DECIMAL(38,0))) AS s, count(salary) AS n
  FROM employees GROUP BY dept, spark_partition_id()
),
counts AS (SELECT dept, sum(rows) AS employees, sum(n) AS salaried FROM parts GROUP BY dept),
means AS (SELECT dept, mean_merge(s, n) AS mean_salary FROM parts GROUP BY dept)
SELECT c.dept, c.employees, c.salaried, m.mean_salary
FROM counts c JOIN means m ON c.dept <=> m.dept
"""


def employee_rows(lines: DataFrame) -> DataFrame:
    """Employees from JSON object lines: ``dept`` string and integer ``salary`` (null otherwise)."""
    return parsed_objects(lines).select(
        integer_member(F.col("_v"), "id").alias("id"),
        string_member(F.col("_v"), "name").alias("name"),
        string_member(F.col("_v"), "dept").alias("dept"),
        integer_member(F.col("_v"), "salary").alias("salary"),
    )


def _employees_view(spark: SparkSession, base: str) -> None:
    register_mean(spark, "mean_merge")
    employee_rows(read_table(spark, base, "employee_json")).createOrReplaceTempView("employees")


def mean_salary(spark: SparkSession, base: str) -> DataFrame:
    _employees_view(spark, base)
    return spark.sql(MEAN_SALARY_SQL)


def mean_salary_by_dept(spark: SparkSession, base: str) -> DataFrame:
    _employees_view(spark, base)
    return spark.sql(MEAN_SALARY_BY_DEPT_SQL)
