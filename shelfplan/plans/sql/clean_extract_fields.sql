SELECT {cleaned} FROM sales_extract WHERE {non_blank}
