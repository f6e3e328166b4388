from tillsight.operators.roles import bind_roles


def bound(spark, columns):
    """columns: (name, all_dates, all_numbers) in header order."""
    rows = [(0, i + 1, n, d, x) for i, (n, d, x) in enumerate(columns)]
    prof = spark.createDataFrame(rows, "blob_id long, column_no int, column_name string, all_dates boolean, "
                                       "all_numbers boolean")
    return {r.role: (r.column_name, r.via) for r in bind_roles(prof).collect()}


def test_keyword_binding_cases(spark):
    assert bound(spark, [("Invoice No", False, True), ("Date", True, False), ("Amount", False, True)]) == {
        "date": ("Invoice No", "keyword"), "revenue": ("Amount", "keyword")}
    assert bound(spark, [("Date", True, False), ("Product Category", False, False), ("Amount", False, True)]) == {
        "date": ("Date", "keyword"), "revenue": ("Amount", "keyword"), "product": ("Product Category", "keyword")}
    assert bound(spark, [("Date", True, False), ("Country", False, False), ("Amount", False, True)]) == {
        "date": ("Date", "keyword"), "revenue": ("Amount", "keyword"), "quantity": ("Country", "keyword")}


def test_type_fallbacks(spark):
    assert bound(spark, [("id", False, True), ("x", False, True)]) == {"revenue": ("id", "type")}
    assert bound(spark, [("ts", True, False), ("value", False, True), ("event_type", False, False)]) == {
        "date": ("ts", "type"), "revenue": ("value", "keyword"), "category": ("event_type", "keyword")}


def test_underscore_names_are_not_scored(spark):
    assert bound(spark, [("_date", False, False), ("when", True, False)]) == {"date": ("when", "keyword")}
