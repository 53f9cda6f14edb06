-- Saved query: every product line of the live invoices between two dates, not only the clinical ones.
-- Spark SQL over the source tables registered as views under their names.
-- Parameters: :start and :end (dates as text, both taken at midnight).
WITH groups AS (SELECT Id, Nivel, Descricao FROM product_group)
SELECT e.Sigla AS Centro, h.DataCriacao, sec.Descricao AS Secao, fam.Descricao AS Familia
FROM doc_line l
JOIN doc_header h ON h.Id = l.IdCabecalhoDocumentoVenda
LEFT JOIN company e ON e.Id = h.IdEmpresa
LEFT JOIN product p ON p.Numero = l.NumeroProduto
LEFT JOIN groups sec ON sec.Id = p.IdSeccao AND sec.Nivel = 'Seccao'
LEFT JOIN groups fam ON fam.Id = p.IdFamilia AND fam.Nivel = 'Familia'
WHERE upper(rtrim(l.TipoLinha)) = 'P'
  AND upper(rtrim(h.Documento)) = 'FAT' AND upper(rtrim(h.Estado)) <> 'A'
  AND h.Data BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)
