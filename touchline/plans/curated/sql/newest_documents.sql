-- uses: typed_documents, latest_batch, batch_audit
SELECT d.*, accepted
FROM typed_documents d JOIN batch_audit USING (model, id_file)
WHERE id IN (SELECT id FROM latest_batch)
