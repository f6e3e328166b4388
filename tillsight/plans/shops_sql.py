"""What the jobs in ``shops`` return, stated as plain SQL (DuckDB, tables as views), to test them."""

# The money rule of parse_line_revenue stated as plain SQL (DuckDB, tables as views), to test the job.
LINE_REVENUE_SQL = r"""
select upload_id, line_no, total_sales as raw_amount,
  case when regexp_matches(regexp_replace(total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       then cast(regexp_replace(total_sales, '[^0-9.\-]', '', 'g') as double) end as revenue
from (select distinct upload_id, line_no, total_sales from shop_orders)
"""

# The per-file date vote of parse_order_dates stated as plain SQL (DuckDB), to test the job.
ORDER_DATES_SQL = r"""
with lines as (select distinct upload_id, line_no, order_date from shop_orders),
p as (
  select upload_id, line_no,
    try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') as p0,
    try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') as p1,
    try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') as p2,
    try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') as p3,
    try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%b %d, %Y') as p4
  from lines),
v as (
  select upload_id, count(p0) as n0, count(p1) as n1, count(p2) as n2, count(p3) as n3, count(p4) as n4,
         greatest(count(p0), count(p1), count(p2), count(p3), count(p4)) as best
  from p group by upload_id),
c as (
  select upload_id,
    case when best = 0 then null
         when n0 = best then 'yyyy-MM-dd' when n1 = best then 'yyyy-MM-dd HH:mm:ss'
         when n3 = best then 'MM/dd/yyyy' when n2 = best then 'dd/MM/yyyy' else 'MMM d, yyyy' end as date_format
  from v)
select p.upload_id, p.line_no, c.date_format,
  case c.date_format when 'yyyy-MM-dd' then p0 when 'yyyy-MM-dd HH:mm:ss' then p1 when 'dd/MM/yyyy' then p2
       when 'MM/dd/yyyy' then p3 when 'MMM d, yyyy' then p4 end as order_ts
from p join c using (upload_id)
"""

# The rejection reasons of quarantine_bad_lines stated as plain SQL (DuckDB), to test the job.
QUARANTINE_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
lines as (select distinct upload_id, line_no, shop_id, order_date, total_sales from shop_orders),
r as (
  select l.upload_id, l.line_no, l.shop_id, l.order_date, l.total_sales, d.order_ts,
    coalesce(regexp_replace(l.order_date, '^\s+|\s+$', '', 'g'), '') = '' as date_blank,
    coalesce(regexp_replace(l.total_sales, '^\s+|\s+$', '', 'g'), '') = '' as amount_blank,
    regexp_matches(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') as amount_ok
  from lines l join dates d using (upload_id, line_no)),
q as (
  select upload_id, line_no, shop_id, order_date as raw_date, total_sales as raw_amount,
    list_filter([case when date_blank then 'missing_date' end,
                 case when not date_blank and order_ts is null then 'bad_date' end,
                 case when amount_blank then 'missing_amount' end,
                 case when not amount_blank and not coalesce(amount_ok, false) then 'bad_amount' end],
                lambda x: x is not null) as reasons
  from r)
select upload_id, line_no, shop_id, reasons, raw_date, raw_amount from q where len(reasons) > 0
"""

# The current-version rule of merge_reuploaded_files stated as plain SQL (DuckDB), to test the job.
CURRENT_LINES_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
lines as (select distinct upload_id, line_no, shop_id, product, qty, total_sales, store from shop_orders),
cur as (
  select upload_id, upload_id = first_value(upload_id) over (
           partition by shop_id, file_name order by uploaded_at desc, upload_id desc) as is_current
  from upload_files)
select l.upload_id, l.line_no, l.shop_id, f.file_name, d.order_ts, l.product,
  coalesce(case when regexp_matches(regexp_replace(l.qty, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 and isfinite(try_cast(regexp_replace(l.qty, '^\s+|\s+$', '', 'g') as double))
            then try_cast(regexp_replace(l.qty, '^\s+|\s+$', '', 'g') as double) end, 0.0) as quantity,
  case when regexp_matches(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       then cast(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g') as double) end as revenue,
  l.store
from lines l
join dates d using (upload_id, line_no)
left join upload_files f using (upload_id)
left join cur using (upload_id)
where cur.is_current is null or cur.is_current
"""

# The per-file counts of upload_quality_report stated as plain SQL (DuckDB), to test the job.
UPLOAD_QUALITY_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
bad as (""" + QUARANTINE_SQL + r"""),
received as (select upload_id, count(*) as received_rows, count(distinct line_no) as lines from shop_orders
             group by upload_id),
flags as (
  select upload_id,
    count(*) filter (where list_contains(reasons, 'missing_date') or list_contains(reasons, 'bad_date')) as bad_dates,
    count(*) filter (where list_contains(reasons, 'missing_amount') or list_contains(reasons, 'bad_amount'))
      as bad_amounts
  from bad group by upload_id),
tuples as (
  select upload_id, count(*) as n from (
    select distinct upload_id, bill_no, order_date, product, category, qty, unit_price, total_sales, store
    from shop_orders) group by upload_id),
fmt as (select upload_id, any_value(date_format) as date_format from dates group by upload_id)
select f.upload_id, f.shop_id, f.file_name,
  coalesce(r.received_rows, 0) as received_rows, coalesce(r.lines, 0) as lines,
  coalesce(r.received_rows, 0) - coalesce(r.lines, 0) as replays,
  coalesce(b.bad_dates, 0) as bad_dates, coalesce(b.bad_amounts, 0) as bad_amounts,
  coalesce(r.lines, 0) - coalesce(t.n, 0) as repeated_lines, m.date_format
from upload_files f
left join received r using (upload_id) left join flags b using (upload_id)
left join tuples t using (upload_id) left join fmt m using (upload_id)
"""

# The lateness rule of late_upload_report (grace 35 days) stated as plain SQL (DuckDB), to test the job.
LATE_UPLOADS_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
lines as (select distinct upload_id, line_no, shop_id, ingested_at from shop_orders),
d as (
  select l.shop_id, strftime(d.order_ts, '%Y-%m') as month,
    epoch_us(l.ingested_at) - epoch_us(date_trunc('month', d.order_ts) + interval 1 month) as delay_us
  from lines l join dates d using (upload_id, line_no) where d.order_ts is not null)
select shop_id, month, count(*) filter (where delay_us > 35 * 86400000000) as late_lines, count(*) as all_lines,
  max(floor(delay_us / 86400000000)) filter (where delay_us > 35 * 86400000000)::bigint as max_delay_days
from d group by shop_id, month
having count(*) filter (where delay_us > 35 * 86400000000) > 0
"""

# The clean table of clean_shop_orders (without calendar columns) stated as plain SQL (DuckDB).
CLEAN_LINES_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
lines as (select distinct upload_id, line_no, shop_id, bill_no, product, category, qty, unit_price, total_sales, store
          from shop_orders),
cur as (
  select upload_id, upload_id = first_value(upload_id) over (
           partition by shop_id, file_name order by uploaded_at desc, upload_id desc) as is_current
  from upload_files),
typed as (
  select l.shop_id, l.bill_no, d.order_ts, l.product, l.category,
    coalesce(case when regexp_matches(regexp_replace(l.qty, '^\s+|\s+$', '', 'g'),
                                      '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   and isfinite(try_cast(regexp_replace(l.qty, '^\s+|\s+$', '', 'g') as double))
              then try_cast(regexp_replace(l.qty, '^\s+|\s+$', '', 'g') as double) end, 0.0) as quantity,
    l.unit_price,
    case when regexp_matches(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         then cast(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g') as double) end as revenue,
    l.store
  from lines l join dates d using (upload_id, line_no) left join cur using (upload_id)
  where (cur.is_current is null or cur.is_current) and d.order_ts is not null),
med as (select shop_id, quantile_cont(revenue, 0.5) as median from typed group by shop_id),
filled as (select t.* replace (coalesce(t.revenue, m.median) as revenue) from typed t join med m using (shop_id)),
q as (select shop_id, quantile_cont(revenue, 0.25) as q1, quantile_cont(revenue, 0.75) as q3 from filled
      group by shop_id)
select distinct f.shop_id, f.bill_no, f.order_ts, f.product, f.category, f.quantity, f.unit_price, f.revenue, f.store
from filled f join q using (shop_id)
where f.revenue <= q.q3 + 5 * (q.q3 - q.q1)
"""

# clean_shop_orders with its calendar columns, as plain SQL (DuckDB).
CLEAN_SHOP_ORDERS_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r""")
select *, strftime(order_ts, '%Y-%m') as month, weekofyear(order_ts)::int as iso_week, dayname(order_ts) as weekday,
  year(order_ts)::int as year, month(order_ts)::int as month_no
from clean
"""

# Monthly revenue per shop over the clean table (money summed as decimal), to test monthly_avg_order.
MONTHLY_AVG_ORDER_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r""")
select shop_id, strftime(order_ts, '%Y-%m') as month,
  sum(cast(revenue as decimal(28,6)))::double / count(*) as avg_order, count(*) as lines
from clean group by shop_id, month
"""

QUARTERLY_REVENUE_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r""")
select shop_id, strftime(order_ts, '%Y') || '-Q' || quarter(order_ts) as quarter,
  sum(cast(revenue as decimal(28,6)))::double as revenue, count(*) as lines
from clean group by shop_id, quarter
"""

PRODUCT_REVENUE_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
p as (select shop_id, product, sum(cast(revenue as decimal(28,6)))::double as revenue, count(*) as lines
      from clean where product is not null group by shop_id, product)
select shop_id, product, revenue, lines, count(*) over (partition by shop_id) as shop_products from p
"""

PERIOD_COVERAGE_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
a as (select shop_id, min(order_ts) as first_ts, max(order_ts) as last_ts from clean group by shop_id)
select shop_id, first_ts, last_ts, strftime(first_ts, '%b %Y') || ' – ' || strftime(last_ts, '%b %Y') as date_range,
  ((year(last_ts) - year(first_ts)) * 12 + month(last_ts) - month(first_ts) + 1)::int as n_months
from a
"""

REVENUE_DELTA_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
m as (select shop_id, strftime(order_ts, '%Y-%m') as month, sum(cast(revenue as decimal(28,6)))::double as revenue
      from clean group by shop_id, month),
w as (select shop_id, month, revenue,
        lag(month) over (partition by shop_id order by month) as prev_month,
        lag(revenue) over (partition by shop_id order by month) as prev,
        row_number() over (partition by shop_id order by month desc) as r
      from m),
t as (select shop_id, prev_month, month as last_month, prev, revenue as last,
        case when prev = 0 then 0.0 else (revenue - prev) / prev * 100.0 end as pct
      from w where r = 1 and prev_month is not null)
select *, case when pct >= 0 then 'up' else 'down' end as direction from t
"""

# Monthly series of every shop over the clean table, the base of the statements below.
MONTHLY_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r""")
select shop_id, strftime(order_ts, '%Y-%m') as month, sum(cast(revenue as decimal(28,6)))::double as revenue,
  count(*) as lines
from clean group by shop_id, month
"""

MONTHLY_REVENUE_TREND_SQL = r"""
with m as (""" + MONTHLY_SQL + r""")
select shop_id, month, revenue,
  avg(revenue) over (partition by shop_id order by month rows between 2 preceding and current row) as ma3, lines
from m
"""

WEEKDAY_REVENUE_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
days as (select * from (values ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
                               ('Saturday', 6), ('Sunday', 7)) t(weekday, day_no)),
cells as (select shop_id, dayname(order_ts) as weekday, sum(cast(revenue as decimal(28,6)))::double as revenue,
            count(*) as lines from clean group by shop_id, weekday)
select s.shop_id, d.weekday, d.day_no::int as day_no, coalesce(c.revenue, 0.0) as revenue, coalesce(c.lines, 0) as lines
from (select distinct shop_id from clean) s cross join days d
left join cells c on c.shop_id = s.shop_id and c.weekday = d.weekday
"""

MOM_GROWTH_SQL = r"""
with m as (""" + MONTHLY_SQL + r"""),
w as (select shop_id, month, revenue, lag(month) over (partition by shop_id order by month) as prev_month,
        lag(revenue) over (partition by shop_id order by month) as prev from m)
select shop_id, month, prev_month, (revenue - prev) / prev * 100.0 as growth,
  round_even((revenue - prev) / prev * 100.0, 1) as growth_1
from w where prev is not null and prev != 0
"""

BEST_WORST_MONTH_SQL = r"""
with m as (""" + MONTHLY_SQL + r""")
select shop_id, arg_min(month, (-revenue, month)) as best_month, max(revenue) as best_revenue,
  arg_min(month, (revenue, month)) as worst_month, min(revenue) as worst_revenue
from m group by shop_id
"""

TOP_PRODUCTS_SQL = r"""
with p as (""" + PRODUCT_REVENUE_SQL + r"""),
r as (select shop_id, row_number() over (partition by shop_id order by revenue desc, product) as rank, product, revenue
      from p)
select shop_id, rank::int as rank, product, revenue from r where rank <= 10
"""

PEAK_MONTH_FLAGS_SQL = r"""
with m as (""" + MONTHLY_SQL + r""")
select shop_id, month, revenue, revenue = max(revenue) over (partition by shop_id) as is_peak from m
"""

LINEAR_TREND_SQL = r"""
with m as (""" + MONTHLY_SQL + r"""),
x as (select shop_id, revenue, (row_number() over (partition by shop_id order by month) - 1) as x from m)
select shop_id, count(*)::int as n, regr_slope(revenue, x) as slope, regr_intercept(revenue, x) as intercept
from x group by shop_id having count(*) >= 3
"""

BOTTOM_PRODUCTS_SQL = r"""
with p as (""" + PRODUCT_REVENUE_SQL + r"""),
r as (select shop_id, row_number() over (partition by shop_id order by revenue, product) as rank, product, revenue
      from p)
select shop_id, rank::int as rank, product, revenue from r where rank <= 3
"""

TOP_CATEGORIES_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
c as (select shop_id, category, sum(cast(revenue as decimal(28,6)))::double as revenue from clean
      where category is not null group by shop_id, category),
r as (select shop_id, row_number() over (partition by shop_id order by revenue desc, category) as rank, category,
        revenue from c)
select shop_id, rank::int as rank, category, revenue from r where rank <= 6
"""

BEST_PRODUCT_SQL = r"""
with t as (""" + TOP_PRODUCTS_SQL + r""")
select shop_id, product, revenue,
  case when length(product) > 22 then substring(product, 1, 22) || '…' else product end as label
from t where rank = 1
"""

MOST_FREQUENT_PRODUCT_SQL = r"""
with p as (""" + PRODUCT_REVENUE_SQL + r"""),
r as (select shop_id, product, lines, row_number() over (partition by shop_id order by lines desc, product) as rank
      from p)
select shop_id, product, lines, substring(product, 1, 22) as label from r where rank = 1
"""

DUPLICATE_LINES_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
clean as (""" + CLEAN_LINES_SQL + r"""),
lines as (select distinct upload_id, line_no, shop_id, total_sales from shop_orders),
cur as (
  select upload_id, upload_id = first_value(upload_id) over (
           partition by shop_id, file_name order by uploaded_at desc, upload_id desc) as is_current
  from upload_files),
typed as (
  select l.shop_id,
    case when regexp_matches(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         then cast(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g') as double) end as revenue
  from lines l join dates d using (upload_id, line_no) left join cur using (upload_id)
  where (cur.is_current is null or cur.is_current) and d.order_ts is not null),
med as (select shop_id, quantile_cont(revenue, 0.5) as median from typed group by shop_id),
filled as (select t.shop_id, coalesce(t.revenue, m.median) as revenue from typed t join med m using (shop_id)),
q as (select shop_id, quantile_cont(revenue, 0.25) as q1, quantile_cont(revenue, 0.75) as q3 from filled
      group by shop_id),
before as (select f.shop_id, count(*) as lines_before from filled f join q using (shop_id)
           where f.revenue <= q.q3 + 5 * (q.q3 - q.q1) group by f.shop_id),
after as (select shop_id, count(*) as lines_after from clean group by shop_id)
select shop_id, lines_before, lines_after, lines_before - lines_after as duplicates from before join after using (shop_id)
"""

CATEGORY_MONTH_MATRIX_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
cats as (select distinct shop_id, category from clean where category is not null),
months as (select distinct shop_id, strftime(order_ts, '%Y-%m') as month from clean),
cells as (select shop_id, category, strftime(order_ts, '%Y-%m') as month,
            sum(cast(revenue as decimal(28,6)))::double as revenue
          from clean where category is not null group by shop_id, category, month)
select c.shop_id, c.category, m.month, coalesce(x.revenue, 0.0) as revenue
from cats c join months m using (shop_id)
left join cells x on x.shop_id = c.shop_id and x.category = c.category and x.month = m.month
"""

RECENT_WEEKDAY_REVENUE_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
cells as (select shop_id, strftime(order_ts, '%Y-%m') as month, dayname(order_ts) as weekday,
            sum(cast(revenue as decimal(28,6)))::double as revenue, count(*) as lines
          from clean group by shop_id, month, weekday),
r as (select *, dense_rank() over (partition by shop_id order by month desc) as k from cells)
select shop_id, month, weekday, revenue, lines from r where k <= 6
"""

PRODUCT_MONTHLY_TREND_SQL = r"""
with clean as (""" + CLEAN_LINES_SQL + r"""),
m as (select shop_id, product, strftime(order_ts, '%Y-%m') as month,
        sum(cast(revenue as decimal(28,6)))::double as revenue
      from clean where product is not null group by shop_id, product, month)
select shop_id, product, month, revenue,
  avg(revenue) over (partition by shop_id, product order by month rows between 2 preceding and current row) as ma3
from m
"""

AVG_ORDER_DELTA_SQL = r"""
with m as (""" + MONTHLY_AVG_ORDER_SQL + r"""),
w as (select shop_id, month, avg_order,
        lag(month) over (partition by shop_id order by month) as prev_month,
        lag(avg_order) over (partition by shop_id order by month) as prev,
        row_number() over (partition by shop_id order by month desc) as r
      from m),
t as (select shop_id, prev_month, month as last_month, prev, avg_order as last,
        case when prev = 0 then 0.0 else (avg_order - prev) / prev * 100.0 end as pct
      from w where r = 1 and prev_month is not null)
select *, case when pct >= 0 then 'up' else 'down' end as direction from t
"""

REVENUE_MEDIAN_FILL_SQL = r"""
with dates as (""" + ORDER_DATES_SQL + r"""),
lines as (select distinct upload_id, line_no, shop_id, total_sales from shop_orders),
cur as (
  select upload_id, upload_id = first_value(upload_id) over (
           partition by shop_id, file_name order by uploaded_at desc, upload_id desc) as is_current
  from upload_files),
typed as (
  select l.shop_id,
    case when regexp_matches(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         then cast(regexp_replace(l.total_sales, '[^0-9.\-]', '', 'g') as double) end as revenue
  from lines l join dates d using (upload_id, line_no) left join cur using (upload_id)
  where (cur.is_current is null or cur.is_current) and d.order_ts is not null)
select shop_id, count(*) as dated_lines, quantile_cont(revenue, 0.5) as median, count(*) - count(revenue) as filled
from typed group by shop_id
"""

# The quantity rule of coerce_quantity_job stated as plain SQL (DuckDB), to test the job.
LINE_QUANTITY_SQL = r"""
select upload_id, line_no, qty as raw_qty,
  coalesce(case when regexp_matches(regexp_replace(qty, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 and isfinite(try_cast(regexp_replace(qty, '^\s+|\s+$', '', 'g') as double))
            then try_cast(regexp_replace(qty, '^\s+|\s+$', '', 'g') as double) end, 0.0) as quantity
from (select distinct upload_id, line_no, qty from shop_orders)
"""
