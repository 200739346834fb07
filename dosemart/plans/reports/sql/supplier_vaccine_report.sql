SELECT if(grouping(v.supplier) = 0, v.supplier, '# Total Supplier') AS supplier,
    if(grouping(v.name) = 0, v.name, '# Total Vaccines') AS vaccine, count(*) AS total
FROM facts JOIN vaccine_rows v ON vaccines_id = v.id
GROUP BY CUBE (v.supplier, v.name) HAVING total > 0
