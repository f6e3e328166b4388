"""What the jobs in ``wholesale`` return, stated as plain SQL (DuckDB, tables as views), to test them."""

REGION_MONTHLY_REVENUE_SQL = """
select r_name as region, strftime(l_shipdate, '%Y-%m') as month,
  coalesce(sum(cast(l_extendedprice as decimal(28,6))), 0)::double as revenue, count(*) as lines
from lineitem
left join orders on o_orderkey = l_orderkey
left join customer on c_custkey = o_custkey
left join (select distinct * from nation) on n_nationkey = c_nationkey
left join (select distinct * from region) on r_regionkey = n_regionkey
where l_shipdate is not null group by region, month
"""
