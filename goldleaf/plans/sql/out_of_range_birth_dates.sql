SELECT DISTINCT bdate FROM {demographics} WHERE {lower_bound} bdate > DATE '{as_of}'
