SELECT 'participants' AS table_name, payeeseq AS seq, lastname AS label, createdate, removedate FROM participants
UNION ALL SELECT 'pay_periods', periodseq, name, createdate, removedate FROM pay_periods
UNION ALL SELECT 'classifiers', classifierseq, name, createdate, removedate FROM classifiers
UNION ALL SELECT 'category_classifiers', categoryclassifiersseq, tree_name, createdate, removedate
FROM category_classifiers
