-- uses: typed_documents, batch_audit
SELECT d.*, loaded_at, load_no
FROM typed_documents d JOIN batch_audit USING (model, id_file)
WHERE accepted
